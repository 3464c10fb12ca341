"""Batch jobs for the power plant registries. Each takes a SparkSession and a directory of Parquet tables."""
