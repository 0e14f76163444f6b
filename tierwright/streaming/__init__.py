"""Structured Streaming jobs: change capture, current state, dedup, file ingest."""
