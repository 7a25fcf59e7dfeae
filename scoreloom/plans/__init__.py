"""Predefined queries. Each takes a SparkSession and a folder of tables and returns a DataFrame.

Plans never modify the input folder: those that run a write job use a temporary store under
`spark.checkpoint.dir`. The `sql` folder has DuckDB equivalents of most plans, which the tests compare against.
"""
