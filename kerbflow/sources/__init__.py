"""Schema definitions, readers and writers for tables, exports and reports."""
