"""Structured Streaming versions of the ingest and alert jobs."""
