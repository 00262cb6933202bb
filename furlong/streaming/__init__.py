"""Structured Streaming jobs: continuous ingestion and scoring."""
