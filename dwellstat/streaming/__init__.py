"""Structured Streaming jobs: response ingest and the current-facts table."""
