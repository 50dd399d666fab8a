"""Structured Streaming jobs: feed ingestion, last-copy dedup, per-vessel call upkeep,
the streamed warehouse refresh and running aggregates."""
