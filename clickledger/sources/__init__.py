"""Table definitions and their Parquet and CSV readers and writers."""
