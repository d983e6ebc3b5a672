"""Batch jobs. Each takes a SparkSession and an input location, and returns its result."""
