"""Warehouse load jobs: full refreshes, merges, appends and corrections."""
