"""General DataFrame operators: spine, alignment, fill, enrichment, rollups, time calculations."""
