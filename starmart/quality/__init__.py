"""Data quality: pre-load checks of the extracts and post-load audits of the warehouse."""
