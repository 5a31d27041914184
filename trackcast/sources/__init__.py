"""Data I/O: schemas, Parquet, CSV, raw deliveries, and table and model persistence."""
