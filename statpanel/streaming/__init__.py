"""Structured Streaming jobs: exactly-once landing ingest and request counts."""
