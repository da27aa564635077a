"""Helpers for passing many numeric columns to a Python task as a single matrix.

Spark converts one array column to Arrow more than twice as fast as the equivalent scalar columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the given columns into an array of doubles, replacing nulls with NaN."""
    elements_sql = ", ".join(f"coalesce(`{name}`, double('NaN'))" for name in columns)
    return F.expr(f"array({elements_sql})")
