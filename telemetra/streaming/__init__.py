"""Structured Streaming jobs: ingest, daily windows, running reject counts, late readings."""
