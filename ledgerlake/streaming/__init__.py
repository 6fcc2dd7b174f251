"""Structured Streaming jobs: continuous ingest, alerts and turnover."""
