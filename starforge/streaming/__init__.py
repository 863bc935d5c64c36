"""Structured Streaming jobs over landing folders: exactly-once ingest and upserts."""
