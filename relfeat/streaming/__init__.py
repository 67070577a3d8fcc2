"""Structured Streaming jobs: deduplicated ingestion, late-data aware aggregates and keyed upserts."""
