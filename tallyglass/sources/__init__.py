"""Data I/O: explicit schemas, Parquet and CSV files, and tables with upsert support."""
