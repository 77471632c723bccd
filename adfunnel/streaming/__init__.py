"""Structured Streaming jobs: incremental ingestion, counts and scoring with exactly-once output."""
