"""Preparing text corpora for language-model training: scans, filters, deduplication, packing and sharding."""
