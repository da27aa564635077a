"""Predefined jobs and reports, each taking a SparkSession and the input data directory.

Queries that write tables create a new lake in the cluster's shared scratch directory and return
the results read back from it.

Where a result can be expressed in plain SQL, an equivalent DuckDB query is defined next to the
function. Tests use it as the reference for the Spark implementation, which never executes it.
"""
