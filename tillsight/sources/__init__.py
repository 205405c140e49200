"""Readers and writers: Parquet tables, raw CSV lines and files, delimited and header CSV outputs."""
