"""Runnable examples of every job and report, using the delivery service's tables.

Each function takes a SparkSession and the directory containing ``<table>.parquet``, and returns a DataFrame. Jobs write
to new directories under ``spark.checkpoint.dir`` and return their output; input tables are never modified. Where the
result can be expressed in SQL, the function is paired with a DuckDB reference query that the tests compare it against.
"""
