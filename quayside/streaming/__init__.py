"""Structured Streaming jobs: continuous booking enrichment and payment extract ingest."""
