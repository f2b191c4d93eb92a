"""Structured Streaming jobs: file auto-ingest and change-driven merges."""
