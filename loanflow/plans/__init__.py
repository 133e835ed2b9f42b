"""Predefined jobs. Most take a SparkSession and the directory containing the Parquet input tables.

Jobs that write files take an ``output_dir``, which defaults to a temporary directory that exists
for the lifetime of the application. The ``*_sql`` modules contain equivalent DuckDB SQL queries,
which the tests use as reference implementations.
"""
