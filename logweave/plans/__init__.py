"""Whole queries: each function takes a SparkSession and the folder holding the raw
tables and returns a DataFrame (writing jobs also take an output folder)."""
