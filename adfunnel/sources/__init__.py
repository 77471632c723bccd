"""Readers and writers: Parquet tables, tab-separated files and validated ingestion."""
