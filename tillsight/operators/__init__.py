"""DataFrame operators: cleaning, enrichment, validation, keyed table, reports and statistics."""
