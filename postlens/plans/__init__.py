"""Batch jobs.  Each job takes a SparkSession and the folder holding the tables."""
