"""Readers for extracts and delivered CSV files, and writers for exports."""
