"""Load operational data into analytics tables with Spark, and keep it current."""

__version__ = "0.1.0"
