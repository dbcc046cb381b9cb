"""Predefined queries. Each takes a SparkSession and a directory of Parquet input tables and returns a DataFrame.

The queries run the library's jobs on those tables with fixed parameters. Any output is written to a new directory
under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, ``sql/`` holds an independent DuckDB
reference definition that the tests compare the query against.
"""
