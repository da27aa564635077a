"""Ratios, percentages and conditional aggregates that are safe on empty groups."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def sum_where(condition: Column, value_col: str) -> Column:
    """Sum a column over rows matching the condition, returning 0 if there are no values."""
    return F.coalesce(F.sum(F.when(condition, F.col(value_col))), F.lit(0))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, or null if the divisor is 0."""
    return F.call_function("div", dividend, F.nullifzero(divisor))


def percent(count: Column, total: Column, digits: int = 4) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up, or null if ``total`` is 0.

    Rounding uses integer arithmetic, so it is exact for counts of any size.
    """
    scale = 10**digits
    numerator = count.cast("decimal(20, 0)") * (200 * scale) + total
    return integer_divide(numerator, total * 2) / scale


def fraud_rate_pct() -> Column:
    """Return ``fraud_count`` as a percentage of ``total_txns``."""
    return percent(F.col("fraud_count"), F.col("total_txns")).alias("fraud_rate_pct")


def over_all_groups(aggregate: Column) -> Column:
    """Apply an aggregate over an unpartitioned window. Intended for small, pre-aggregated tables."""
    return aggregate.over(Window.partitionBy())
