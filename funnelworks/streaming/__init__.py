"""Structured Streaming versions of the feed ingest and running aggregates."""
