"""Parquet and JSON storage for table data and job state, on any file system Spark supports."""
