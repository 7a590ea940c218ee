"""Named queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that runs a job gives it a new output directory under the shared directory and returns the
job's output. Queries that can be expressed in SQL have a DuckDB reference statement, ``..._SQL``,
which the tests compare them against.
"""
