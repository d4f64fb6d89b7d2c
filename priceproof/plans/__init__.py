"""Batch jobs. Each takes a SparkSession and the input table directory and returns its result.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory holds equivalent DuckDB queries for the relational jobs.
"""
