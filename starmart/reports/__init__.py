"""Reports and lookups on the warehouse."""
