"""Build the Gold KPI tables.

All tables except ``top_frauds`` need only counts, sums, minimums and maximums, which can be
aggregated incrementally. Each therefore accepts either payments with their features or the few
hundred pre-aggregated rows from ``summarize``. A single scan of Silver serves every table, and
per-batch summaries can be merged into an overall summary.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.features import amount_bucket, is_fraud, is_legit, time_of_day
from txnrisk.functions.measures import over_all_groups, percent, sum_where
from txnrisk.operators.ordering import top_with_ties
from txnrisk.schema import PCA_COLUMNS
from txnrisk.settings import DEFAULT_RULES, FeatureRules

TOP_N_FRAUDS = 10

# Payment columns that the KPI tables depend on.
SOURCE_COLUMNS = ("txn_id", "time_sec", *PCA_COLUMNS[:5], "amount", "class_label")

_SEGMENT_COLUMNS = (
    "class_label",
    "day_number",
    "hour_of_day",
    "is_night",
    "amount_bucket",
)
_TOP_FRAUD_COLUMNS = (
    "txn_id",
    "time_sec",
    "hour_of_day",
    "amount",
    "amount_log",
    "is_night",
    *PCA_COLUMNS[:5],
)


def _ensure_summary(df: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Add the summary columns to each payment, or return an existing summary unchanged."""
    if "amount_sum" in df.columns:
        return df
    amount = F.col("amount")
    return df.withColumns(
        {
            "amount_bucket": amount_bucket(rules),
            "txns": F.lit(1),
            "amount_count": amount.isNotNull().cast("int"),
            "amount_sum": amount,
            "amount_min": amount,
            "amount_max": amount,
        }
    )


def summarize(df: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Aggregate payments, or a union of summaries, by class, day, hour and amount bucket."""
    return (
        _ensure_summary(df, rules)
        .groupBy(*_SEGMENT_COLUMNS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("txns", "amount_count", "amount_sum")
            ),
            F.min("amount_min").alias("amount_min"),
            F.max("amount_max").alias("amount_max"),
        )
    )


def _volume_and_rate() -> list[Column]:
    txn_count = F.sum("txns")
    fraud_count = sum_where(is_fraud(), "txns")
    return [
        txn_count.alias("total_txns"),
        fraud_count.alias("fraud_count"),
        percent(fraud_count, txn_count).alias("fraud_rate_pct"),
    ]


def _mean_amount(condition: Column | None = None) -> Column:
    condition = F.lit(True) if condition is None else condition
    mean = F.try_divide(
        sum_where(condition, "amount_sum"), sum_where(condition, "amount_count")
    )
    return F.round(mean, 2)


def fraud_summary(df: DataFrame) -> DataFrame:
    """Compute volume, percentage of total and amount statistics per class."""
    txn_count = F.sum("txns")
    return (
        _ensure_summary(df)
        .groupBy("class_label")
        .agg(
            txn_count.alias("total_transactions"),
            percent(txn_count, over_all_groups(F.sum(txn_count))).alias("pct_of_total"),
            _mean_amount().alias("avg_amount"),
            F.round(F.min("amount_min"), 2).alias("min_amount"),
            F.round(F.max("amount_max"), 2).alias("max_amount"),
            F.round(F.sum("amount_sum"), 2).alias("total_amount"),
        )
        .orderBy("class_label")
    )


def hourly_fraud(df: DataFrame) -> DataFrame:
    """Compute volume and fraud rate per hour of day, and rank the hours by fraud count."""
    txn_count, fraud_count, fraud_rate = _volume_and_rate()
    rank = F.rank().over(Window.orderBy(F.desc("fraud_count")))
    return (
        _ensure_summary(df)
        .groupBy("hour_of_day")
        .agg(
            txn_count,
            fraud_count,
            sum_where(is_legit(), "txns").alias("legit_count"),
            fraud_rate,
        )
        .withColumn("fraud_rank", rank.cast("long"))
        .orderBy("hour_of_day")
    )


def daily_fraud(df: DataFrame) -> DataFrame:
    """Compute daily volume, fraud rate and the mean amount of each class."""
    return (
        _ensure_summary(df)
        .groupBy("day_number")
        .agg(
            *_volume_and_rate(),
            _mean_amount(is_fraud()).alias("avg_fraud_amount"),
            _mean_amount(is_legit()).alias("avg_legit_amount"),
        )
        .orderBy("day_number")
    )


def amount_buckets(df: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Compute volume, fraud rate and mean amount per amount bucket."""
    return (
        _ensure_summary(df, rules)
        .groupBy("amount_bucket")
        .agg(*_volume_and_rate(), _mean_amount().alias("avg_amount"))
        .orderBy("amount_bucket")
    )


def night_vs_day(df: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Compute volume, fraud rate and mean amount for night and day, with night first."""
    return (
        _ensure_summary(df)
        .groupBy("is_night", time_of_day(rules).alias("time_of_day"))
        .agg(*_volume_and_rate(), _mean_amount().alias("avg_amount"))
        .orderBy(F.desc("is_night"))
        .drop("is_night")
    )


def cumulative_fraud(df: DataFrame) -> DataFrame:
    """Compute fraud counts per hour of day and their running total. A null hour sorts first."""
    return (
        _ensure_summary(df)
        .groupBy("hour_of_day")
        .agg(sum_where(is_fraud(), "txns").alias("hourly_frauds"))
        .withColumn(
            "cumulative_frauds",
            F.sum("hourly_frauds").over(Window.orderBy("hour_of_day")),
        )
        .orderBy("hour_of_day")
    )


def segment_totals(df: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Cube volume and fraud rate by day, night flag and amount bucket; null marks a subtotal.

    The cube expands each input row into eight, so it runs on the pre-aggregated summary.
    """
    by_segment = summarize(df, rules).cube("day_number", "is_night", "amount_bucket")
    return by_segment.agg(*_volume_and_rate())


def top_frauds(
    features_df: DataFrame,
    top_n: int = TOP_N_FRAUDS,
    earlier_top: DataFrame | None = None,
) -> DataFrame:
    """Return the largest frauds with their amount_rank. Ties can yield more than ``top_n`` rows.

    ``earlier_top`` is the result for earlier payments. Those payments need not be rescanned,
    because a fraud that drops out of the top N can never re-enter it.
    """
    output_cols = [name for name in _TOP_FRAUD_COLUMNS if name in features_df.columns]
    frauds = features_df.filter(is_fraud()).select(*output_cols)
    if earlier_top is not None:
        frauds = frauds.unionByName(earlier_top.select(*output_cols))
    return top_with_ties(frauds, "amount", top_n, "amount_rank")
