"""Readers and writers: Parquet tables, JSON file trees, CSV exports and
Parquet datasets, each with explicit schemas."""
