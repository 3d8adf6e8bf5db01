"""Batch jobs. Each takes a SparkSession and a data directory; jobs that write output also take ``output_dir``.

Each ``*_sql`` module contains the DuckDB reference queries that the tests compare its sibling module's results against.
"""
