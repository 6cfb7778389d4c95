"""DataFrame transformations for the data model: extracts to dimensions and facts, and back to denormalised rows."""
