"""Structured Streaming jobs: ingest, dedup, running carrier report and scoring."""
