"""Structured Streaming versions of the ingest, scoring and monitoring jobs."""
