"""Single-scan approximate profiling that shuffles fixed-size sketches instead of raw values."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.cluster import coalesce_scan, get_task_count
from txnrisk.functions.features import is_small_amount
from txnrisk.schema import PCA_COLUMNS
from txnrisk.settings import DEFAULT_RULES, FeatureRules
from txnrisk.sources.small import fill_missing_keys

PERCENTILES = (1, 25, 50, 75, 99)


def _build_column_sketches(
    df: DataFrame,
    columns: Sequence[str],
    build_sketch: Callable[[str], Column],
    merge_sketches: Callable[[str], Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and column_name, with its value_count and sketch.

    Partial sketches from the scan tasks are merged in two stages, so no task receives all of them.
    """
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            build_sketch(name).alias("sketch"),
        )
        for name in columns
    )
    salt = F.spark_partition_id() % math.isqrt(4 * get_task_count(df.sparkSession))
    return (
        coalesce_scan(df.select(*group_by, *columns))
        .withColumn("_lot", salt)
        .groupBy(*group_by, "_lot")
        .agg(F.array(*profiles).alias("profiles"))
        .select(*group_by, F.inline("profiles"))
        .groupBy(*group_by, "column_name")
        .agg(
            F.sum("value_count").alias("value_count"),
            merge_sketches("sketch").alias("sketch"),
        )
    )


def class_quantiles(
    payments: DataFrame,
    columns: Sequence[str] = (*PCA_COLUMNS, "amount"),
    percentiles: Sequence[int] = PERCENTILES,
    sketch_size: int = 8000,
) -> DataFrame:
    """Estimate percentiles per column and class with KLL sketches. Each is an observed value.

    At the default sketch size, the rank error is below 0.04% with 99% confidence. The sketches
    are randomised, so results can vary by that much between runs.
    """
    sketches = _build_column_sketches(
        payments,
        columns,
        lambda name: F.kll_sketch_agg_double(name, sketch_size),
        lambda name: F.kll_merge_agg_double(name, sketch_size),
        group_by=["class_label"],
    )
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.when(
        F.col("value_count") > 0,
        F.kll_sketch_get_quantile_double("sketch", probabilities),
    )
    return (
        sketches.withColumn("estimates", estimates)
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percentile")
        )
        .select(
            *("class_label", "column_name", "percentile", "value_count"),
            F.get("estimates", "place").alias("estimate"),
        )
    )


def distinct_counts(df: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Return each column's non-null count and a HyperLogLog estimate of its distinct count.

    The standard error is ``1.04 / sqrt(2 ** precision_bits)``, or 0.8% by default.
    """

    def build_sketch(name: str) -> Column:
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), precision_bits
        )

    estimates = _build_column_sketches(
        df, df.columns, build_sketch, F.hll_union_agg
    ).select(
        "column_name",
        "value_count",
        F.hll_sketch_estimate("sketch").alias("distinct_estimate"),
    )
    return fill_missing_keys(estimates, "column_name", df.columns).fillna(0)


def frequent_amounts(
    payments: DataFrame,
    min_support: float = 0.005,
    count_error: float = 0.0005,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Find the amounts that account for at least ``min_support`` of all non-null amounts.

    Counts are accurate to within ``count_error`` as a fraction of that total. There are no false
    negatives, but amounts up to twice that error below ``min_support`` may be included.
    """
    threshold = min_support - count_error
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
    num_counters = math.ceil(3.5 / count_error)
    max_results = math.ceil(1 / (threshold - count_error))
    # Adding zero normalises -0.0 to 0.0; the sketch would otherwise count them separately.
    top_amounts = F.call_function(
        "approx_top_k", F.col("amount") + 0.0, F.lit(max_results), F.lit(num_counters)
    )
    return (
        coalesce_scan(payments.select("amount").dropna())
        .agg(F.count("*").alias("rows"), top_amounts.alias("leaders"))
        .select("rows", F.inline("leaders").alias("amount", "estimated_count"))
        .filter(F.col("estimated_count") >= threshold * F.col("rows"))
        .select(
            "amount", "estimated_count", is_small_amount(rules).alias("is_small_amount")
        )
    )
