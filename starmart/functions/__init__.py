"""Column expressions for cleaning, date arithmetic, strict parsing and measures."""
