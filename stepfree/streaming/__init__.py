"""Structured Streaming versions of the ingestion and totals jobs."""
