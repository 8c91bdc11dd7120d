"""Batch jobs. Each takes a SparkSession, an input directory and optional settings, and returns a DataFrame."""
