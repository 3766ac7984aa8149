"""Predefined queries that run each job and report on a directory of input tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is read-only:
jobs are seeded from its state tables and write to a new store in the cluster's shared directory.

``sql/`` holds equivalent DuckDB queries where SQL can express them. The tests compare the results.
"""
