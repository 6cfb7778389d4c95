"""Validated, atomically published Parquet tables and shared scratch storage."""
