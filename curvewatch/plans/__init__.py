"""Batch jobs. Each takes a SparkSession and the path to the raw datasets, and returns a DataFrame."""
