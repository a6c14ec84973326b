"""Whole jobs over a catalog data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame."""
