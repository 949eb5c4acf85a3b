"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that wraps a job runs it against a scratch store and returns its output.
Deterministic queries have a DuckDB reference query in a ``*_sql`` companion module, used in tests.
"""
