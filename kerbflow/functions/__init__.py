"""Column expressions for text, timestamp, numeric and geospatial data."""
