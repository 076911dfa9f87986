"""Structured Streaming versions of scoring and keyed-store ingest."""
