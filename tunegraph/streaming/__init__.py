"""Structured Streaming jobs: count windows, enrichment per window, landing and ingestion."""
