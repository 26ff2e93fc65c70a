"""Incremental ingest and monitoring with Structured Streaming."""
