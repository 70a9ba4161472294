"""Batch jobs over the song tables. Each job takes a SparkSession and a data directory and returns a DataFrame."""
