"""Exact ranks and running totals over tables that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.cluster import materialize


def running_totals(
    df: DataFrame,
    order_by: str,
    measures: Mapping[str, Column],
    group_by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Aggregate counts or sums by a numeric column and compute running totals in its order.

    Returns one row per group and value. Each measure ``m`` also gets ``running_m``, its inclusive
    cumulative sum, and ``total_m``, its group total. The ordering and grouping columns must not
    be null.

    The input is scanned once. Ties are aggregated before the first shuffle, so a hot value becomes
    a single row. Values are range-partitioned and each partition is summed independently, offset
    by the total of the preceding ones, so no task processes more than one range of a group at once.
    """
    by_value = df.groupBy(*group_by, order_by).agg(
        *(measures[m].alias(m) for m in measures)
    )
    partitioned = by_value.repartitionByRange(*group_by, order_by)
    value_totals = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    direction = F.desc if descending else F.asc

    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(direction("_range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_offsets = (
        value_totals.groupBy(*group_by, "_range")
        .agg(*(F.sum(m).alias(m) for m in measures))
        .select(
            *group_by,
            "_range",
            *(
                F.coalesce(F.sum(m).over(preceding_window), F.lit(0)).alias(
                    f"_before_{m}"
                )
                for m in measures
            ),
            *(F.sum(m).over(group_window).alias(f"total_{m}") for m in measures),
        )
    )

    running_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(direction(order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return value_totals.join(range_offsets, [*group_by, "_range"]).select(
        *group_by,
        order_by,
        *measures,
        *(
            (F.col(f"_before_{m}") + F.sum(m).over(running_window)).alias(
                f"running_{m}"
            )
            for m in measures
        ),
        *(f"total_{m}" for m in measures),
    )


def top_with_ties(df: DataFrame, value_col: str, n: int, rank_col: str) -> DataFrame:
    """Return the rows ranked in the top ``n`` by ``value_col`` descending, nulls last.

    Tied rows share a rank and are all kept, so the result can exceed ``n`` rows. Only the top
    distinct values (at most ``n``) are ranked and broadcast; the input rows are never shuffled.
    """
    sort_order = F.desc_nulls_last("_leader")
    top_values = (
        df.groupBy(F.col(value_col).alias("_leader"))
        .count()
        .orderBy(sort_order)
        .limit(n)
    )
    rows_above = F.sum("count").over(Window.orderBy(sort_order)) - F.col("count")
    ranks = top_values.select("_leader", (rows_above + 1).alias(rank_col)).filter(
        F.col(rank_col) <= n
    )
    return df.join(
        F.broadcast(ranks), F.col(value_col).eqNullSafe(F.col("_leader"))
    ).drop("_leader")


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only its top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def latest_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row for each key according to ``order_by``.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    payload = F.struct(*(name for name in df.columns if name != key))
    latest = df.groupBy(key).agg(
        F.max_by(payload, F.struct(*order_by)).alias("_latest")
    )
    return latest.select(key, "_latest.*")
