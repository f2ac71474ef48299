"""Batch jobs. Each built-in job takes a SparkSession and a data directory, and returns a DataFrame."""
