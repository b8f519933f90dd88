"""Structured Streaming jobs: running counts, windowed counts, and file ingest."""
