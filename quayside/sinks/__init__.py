"""Sinks for Parquet directories and Spark catalogs, with staged writes and write confirmation."""
