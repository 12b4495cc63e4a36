"""Structured Streaming versions of the ingest, enrichment and running totals."""
