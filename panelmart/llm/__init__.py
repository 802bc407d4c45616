"""Preparation of text corpora: extraction, filtering, deduplication, mixing and sharding as Spark jobs."""
