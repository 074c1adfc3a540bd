"""End-to-end jobs that read a directory of input tables and produce a result.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Additional parameters default to the
values in :mod:`spanloom.plans.defaults`. Jobs that write output take a ``store`` location, which
defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module contains DuckDB reference queries for the corresponding jobs, using the
default parameters. The tests compare job output against these queries.
"""
