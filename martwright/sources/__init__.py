"""Data sources: Parquet exports, CSV directories and the change feed."""
