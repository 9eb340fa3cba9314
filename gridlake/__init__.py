"""A Parquet data lake and analytics for American football tracking data, built on Spark."""

__version__ = "0.1.0"
