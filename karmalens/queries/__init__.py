"""Built-in queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job or write tables use a new scratch directory, which exists for the lifetime
of the application. Most modules have a companion ``_sql`` module with equivalent DuckDB SQL.
"""
