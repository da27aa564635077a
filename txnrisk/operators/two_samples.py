"""Exact two-sample rank statistics for dozens of columns at once.

Ranking every value of every column would shuffle many times the table's size. Instead, the first
scan builds a fine-grained histogram per column, whose size is independent of the row count and
which gives the exact ordering across bins. The second scan ranks values only in the bins whose
internal order can affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnrisk.cluster import coalesce_scan, materialize
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.ordering import running_totals
from txnrisk.sources.small import fill_missing_keys

# Number of bins per unit of ln(|value|). Affects performance only, never results.
BINS_PER_LOG = 256

# Upper bound on |ln(|x|)| for any finite, non-zero double.
_LOG_LIMIT = 750
_SAMPLES = ("first", "second")


def compare_ranks(
    df: DataFrame,
    columns: Sequence[str],
    in_second: Column,
    bins_per_log: int = BINS_PER_LOG,
) -> DataFrame:
    """Compare the rows where ``in_second`` is true with the rest, for each of ``columns``.

    Nulls are ignored. Returns each sample's count and mean per column_name and, where defined:

    - correlation: Pearson correlation between the value and membership of the second sample;
    - auc_roc: fraction of pairs where the second sample's value is greater, counting ties as half.

    Values are ranked only in bins that contain both samples.
    """
    binned_values = _unpivot_and_bin(df, columns, in_second, bins_per_log)
    bins = _build_histogram(binned_values)
    first_count = F.col("first")
    second_count = F.col("second").cast("double")
    needs_ranking = F.col("is_mixed") & (first_count > 0) & (second_count > 0)

    between_bin_wins = second_count * (
        F.col("below_first") + F.when(needs_ranking, 0).otherwise(first_count / 2)
    )
    within_bin_wins = second_count * (F.col("running_first") - first_count / 2)
    wins = bins.select("column", between_bin_wins.alias("wins")).union(
        _rank_within_bins(binned_values, bins.filter(needs_ranking)).select(
            "column", within_bin_wins
        )
    )
    u_statistics = wins.groupBy("column").agg(F.sum("wins").alias("wins"))
    pair_count = F.col("first_count").cast("double") * F.col("second_count")
    summary = _summarize_columns(bins, u_statistics, columns)
    return summary.withColumn("auc_roc", F.try_divide("wins", pair_count)).drop("wins")


def compare_distributions(
    df: DataFrame,
    columns: Sequence[str],
    in_second: Column,
    bins_per_log: int = BINS_PER_LOG,
) -> DataFrame:
    """Like ``compare_ranks``, but return the Kolmogorov-Smirnov statistic instead of auc_roc.

    ks_distance is the maximum gap between the two empirical CDFs. Values are ranked only in bins
    where the gap could exceed the largest gap at any bin boundary.
    """
    binned_values = _unpivot_and_bin(df, columns, in_second, bins_per_log)

    def cdf_gap(first_rows: Column | int, second_rows: Column | int) -> Column:
        """Return the CDF gap after the given number of rows from each sample within a bin."""
        first_cdf = F.try_divide(F.col("below_first") + first_rows, "all_first")
        return F.abs(
            first_cdf - F.try_divide(F.col("below_second") + second_rows, "all_second")
        )

    first_count, second_count = map(F.col, _SAMPLES)
    bins = _build_histogram(binned_values).withColumn(
        "gap", cdf_gap(first_count, second_count)
    )
    could_exceed_max = F.greatest(
        cdf_gap(first_count, 0), cdf_gap(0, second_count)
    ) > F.max("gap").over(_column_window())
    bins_to_rank = bins.withColumn(
        "is_open", F.col("is_mixed") & could_exceed_max
    ).filter("is_open")

    ranked = _rank_within_bins(binned_values, bins_to_rank).join(
        bins_to_rank.drop(*_SAMPLES), ["column", "bin"]
    )
    within_bin_gaps = ranked.select(
        "column", cdf_gap(F.col("running_first"), F.col("running_second"))
    )
    gaps = bins.select("column", "gap").union(within_bin_gaps)
    return _summarize_columns(
        bins, gaps.groupBy("column").agg(F.max("gap").alias("ks_distance")), columns
    )


def _column_window() -> WindowSpec:
    return Window.partitionBy("column")


def _sample_sizes() -> dict[str, Column]:
    return {"first": F.count_if(~F.col("in_second")), "second": F.count_if("in_second")}


def _unpivot_and_bin(
    df: DataFrame, columns: Sequence[str], in_second: Column, bins_per_log: int
) -> DataFrame:
    """Unpivot to one row per value, with its column index and an order-preserving log-scale bin."""
    values = F.array(*(F.col(name).cast("double") for name in columns))
    value = F.col("value")
    logarithm = F.least(F.log(F.abs(value)), F.lit(_LOG_LIMIT))
    magnitude = F.floor((logarithm + _LOG_LIMIT) * bins_per_log)
    return (
        coalesce_scan(df)
        .withColumn("in_second", in_second.eqNullSafe(True))
        .select("in_second", F.posexplode(values).alias("column", "value"))
        .filter(value.isNotNull() & ~F.isnan(value))
        .withColumn("bin", F.signum(value).cast("long") * magnitude)
    )


def _build_histogram(binned_values: DataFrame) -> DataFrame:
    """Compute moments and each sample's in-bin, below-bin and total counts per column and bin."""
    value = F.col("value")
    bins = binned_values.groupBy("column", "bin").agg(
        *(size.alias(sample) for sample, size in _sample_sizes().items()),
        F.sum(F.when(~F.col("in_second"), value)).alias("first_sum"),
        F.sum(F.when(F.col("in_second"), value)).alias("second_sum"),
        F.avg(value).alias("mean"),
        F.var_pop(value).alias("variance"),
        (F.min(value) < F.max(value)).alias("is_mixed"),
    )
    running_window = _column_window().orderBy("bin")
    size = F.col("first") + F.col("second")
    overall_mean = F.sum(size * F.col("mean")).over(_column_window()) / F.sum(
        size
    ).over(_column_window())
    histogram = bins.select(
        "*",
        *(
            (F.sum(name).over(running_window) - F.col(name)).alias(f"below_{name}")
            for name in _SAMPLES
        ),
        *(F.sum(name).over(_column_window()).alias(f"all_{name}") for name in _SAMPLES),
        (size * (F.col("variance") + F.pow(F.col("mean") - overall_mean, 2))).alias(
            "squares"
        ),
    )
    return materialize(histogram)


def _rank_within_bins(binned_values: DataFrame, bins_to_rank: DataFrame) -> DataFrame:
    """Return each distinct value in the given bins with both samples' within-bin running counts."""
    join_key = (F.shiftleft(F.col("column").cast("long"), 40) + F.col("bin")).alias(
        "key"
    )
    values_to_rank = join_lookup(
        binned_values.select("*", join_key),
        bins_to_rank.select(join_key),
        "key",
        "left_semi",
    )
    return running_totals(
        values_to_rank, "value", _sample_sizes(), group_by=["column", "bin"]
    )


def _summarize_columns(
    bins: DataFrame, statistic: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's counts, means and correlation, and join them to ``statistic``."""
    first_count = F.sum("first")
    second_count = F.sum("second")
    first_mean = F.try_divide(F.sum("first_sum"), first_count)
    second_mean = F.try_divide(F.sum("second_sum"), second_count)
    size_factor = (
        first_count.cast("double") * second_count / (first_count + second_count)
    )
    correlation = (second_mean - first_mean) * F.sqrt(
        F.try_divide(size_factor, F.sum("squares"))
    )
    moments = bins.groupBy("column").agg(
        first_count.alias("first_count"),
        second_count.alias("second_count"),
        first_mean.alias("first_mean"),
        second_mean.alias("second_mean"),
        F.when((F.count("*") > 1) | F.bool_or("is_mixed"), correlation).alias(
            "correlation"
        ),
    )
    column_name = F.get(F.lit(list(columns)), "column")
    summary = (
        moments.join(statistic, "column")
        .withColumn("column_name", column_name)
        .drop("column")
    )
    return fill_missing_keys(summary, "column_name", columns).fillna(
        0, ["first_count", "second_count"]
    )
