"""Table definitions, typed parquet readers and safe parquet sinks."""
