"""Structured Streaming jobs: review ingest and request scoring."""
