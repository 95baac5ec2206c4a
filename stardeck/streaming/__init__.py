"""Structured Streaming jobs with checkpoints: file ingest, change feeds,
stamped appends and chained hops."""
