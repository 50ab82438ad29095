"""I/O layer: schema definitions, Parquet tables, CSV, databases and scratch storage."""
