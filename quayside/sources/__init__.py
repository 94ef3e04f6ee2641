"""Data sources: relational databases, directories of Parquet tables and an issue tracker."""
