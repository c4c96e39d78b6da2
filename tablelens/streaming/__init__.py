"""Structured Streaming forms of the change-feed and CSV-ingest jobs."""
