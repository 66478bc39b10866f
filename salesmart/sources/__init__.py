"""Table I/O: CSV and Parquet directories, persisted layouts and temporary storage."""
