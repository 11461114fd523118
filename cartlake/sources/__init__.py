"""Readers and writers for CSV drops, Parquet tables and shared scratch space."""
