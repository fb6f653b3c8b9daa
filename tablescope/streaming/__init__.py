"""Structured Streaming jobs: monthly totals, quality report, question answers and upload ingest."""
