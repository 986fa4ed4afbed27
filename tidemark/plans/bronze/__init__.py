"""Bronze layer maintenance: validation, profiling, and compaction into a Parquet archive."""
