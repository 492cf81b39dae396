"""Analyses and jobs, each exposed as a function of ``(spark, data_dir)`` over a folder of Parquet tables.

The folder may also be a store. It is never modified: jobs run against a private store in the
session's checkpoint folder. Queries that depend on the shop's ``settings`` take them as an argument.
Where a result can be expressed in plain SQL, a ``*_SQL`` constant (DuckDB dialect) next to the
function provides a reference query, and the tests validate the Spark result against it.
"""
