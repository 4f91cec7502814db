"""Predefined jobs over a directory of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write tables use a new lake in the session's shared directory. The ``*_sql`` modules provide equivalent
DuckDB queries, independent of the Spark code, which the tests use as reference implementations.
"""
