"""Runnable batch jobs. Each takes ``(spark, data_dir)``, wires sources to operators and returns a DataFrame.

Jobs that write output take a ``target`` directory, which defaults to a new scratch directory. A ``*_sql``
module next to a job module holds the equivalent DuckDB queries, which the tests use as a reference.
"""
