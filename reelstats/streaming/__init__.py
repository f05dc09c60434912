"""Structured Streaming jobs: running aggregates, de-duplication, enrichment, windows."""
