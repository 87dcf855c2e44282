"""Batch queries and jobs.

Each takes ``(spark, folder)``, where ``folder`` contains the input tables, and returns a DataFrame. Jobs
also write tables to the folder ``out``, which defaults to a new folder under ``spark.checkpoint.dir``.
A job's result is read back from its output.

Each ``*_sql`` module reimplements the matching module in plain DuckDB SQL as a reference for the tests.
"""
