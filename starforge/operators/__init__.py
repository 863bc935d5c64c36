"""DataFrame operators: deduplication, enrichment joins, quality checks and analytics building blocks."""
