"""Structured Streaming jobs: node view, lag alerts and continuous ingestion."""
