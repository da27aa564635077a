"""Temporal fraud patterns: hourly spikes and card-testing bursts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.features import elapsed_hour, is_fraud
from txnrisk.functions.measures import fraud_rate_pct, percent
from txnrisk.settings import DEFAULT_RULES, FeatureRules


def fraud_timeline(payments: DataFrame, baseline_hours: int = 6) -> DataFrame:
    """Return the fraud rate for each elapsed hour alongside a trailing baseline rate.

    The unpartitioned windows see one row per hour: under 9,000 per year, regardless of volume.
    """
    hour_window = Window.orderBy("elapsed_hour")
    baseline_window = hour_window.rangeBetween(-baseline_hours, -1)
    baseline = percent(
        F.sum("fraud_count").over(baseline_window),
        F.sum("total_txns").over(baseline_window),
    )
    return (
        payments.filter(F.col("time_sec").isNotNull())
        .groupBy(elapsed_hour().alias("elapsed_hour"))
        .agg(
            F.count("*").alias("total_txns"),
            F.count_if(is_fraud()).alias("fraud_count"),
        )
        .select(
            "*",
            fraud_rate_pct(),
            F.sum("fraud_count").over(hour_window).alias("cumulative_frauds"),
            baseline.alias("baseline_rate_pct"),
        )
        .orderBy("elapsed_hour")
    )


def card_testing_bursts(
    payments: DataFrame,
    max_gap_sec: float = 60,
    min_payments: int = 3,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Find bursts of payments of the same small amount, with gaps of at most ``max_gap_sec``.

    Payments in the same ``max_gap_sec``-wide time bucket always belong to one burst, so each bucket
    is pre-aggregated before sessionizing. The window then sees one row per amount and bucket (a
    minute by default), even if a single amount dominates the table.
    """
    amount, time = F.col("amount"), F.col("time_sec")
    time_buckets = (
        payments.filter(
            time.isNotNull() & (amount >= 0) & (amount < rules.small_amount)
        )
        .select("txn_id", "amount", "time_sec", "class_label")
        .distinct()
        .groupBy("amount", F.floor(time / max_gap_sec).alias("slot"))
        .agg(
            F.min(time).alias("start_sec"),
            F.max(time).alias("end_sec"),
            F.count("*").alias("txn_count"),
            F.count_if(is_fraud()).alias("fraud_count"),
        )
    )
    amount_window = Window.partitionBy("amount").orderBy("slot")
    is_new_burst = (
        F.col("start_sec") - F.lag("end_sec").over(amount_window) > max_gap_sec
    )
    return (
        time_buckets.withColumn("after_gap", is_new_burst)
        .withColumn("burst", F.count_if("after_gap").over(amount_window))
        .groupBy("amount", "burst")
        .agg(
            F.min("start_sec").alias("start_sec"),
            F.max("end_sec").alias("end_sec"),
            F.sum("txn_count").alias("txn_count"),
            F.sum("fraud_count").alias("fraud_count"),
        )
        .filter(F.col("txn_count") >= min_payments)
        .drop("burst")
    )
