"""Batch jobs.

Every job takes a SparkSession, the input table directory and keyword options, and returns a DataFrame. Jobs that
persist output write to subdirectories of ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
