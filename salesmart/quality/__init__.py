"""Data quality checks and profiling. Parquet enforces no constraints, so they are checked here."""
