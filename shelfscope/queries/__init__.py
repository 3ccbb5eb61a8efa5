"""Predefined queries: each takes a SparkSession and the input data directory and returns a DataFrame.

They run the operators and jobs on the input tables with fixed settings. Any output is written to a new folder under
``spark.checkpoint.dir``; to write to a custom location, call the underlying job directly.
"""
