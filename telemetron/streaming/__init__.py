"""Structured Streaming jobs: continuous ingest, enrichment and live rollups."""
