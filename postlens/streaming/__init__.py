"""Structured Streaming jobs: live scoring, running counts, archiving and ingestion."""
