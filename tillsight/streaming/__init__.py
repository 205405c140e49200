"""Structured Streaming jobs that keep the keyed table and the store report current."""
