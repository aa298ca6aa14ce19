"""Predefined queries over a capture. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query composes sources, operators and jobs, with default parameters for the tournament of
17 March 2025. Anything it writes goes to a new directory under ``spark.checkpoint.dir``.

Queries that can be expressed in SQL have a DuckDB reference implementation alongside them. It is
written for clarity rather than scale, and the tests verify that both return the same result.
"""
