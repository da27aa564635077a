"""Incrementally update fraud KPIs from streaming payments, counting duplicates only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.features import elapsed_hour, flag, is_fraud, is_small_amount
from txnrisk.functions.measures import fraud_rate_pct
from txnrisk.operators.kpis import TOP_N_FRAUDS
from txnrisk.operators.ordering import top_with_ties
from txnrisk.settings import DEFAULT_RULES, FeatureRules
from txnrisk.sources.lake import Lake, gold
from txnrisk.streaming.dedup import first_arrivals
from txnrisk.streaming.runner import start
from txnrisk.streaming.sinks import add_up, fold_into

LIVE_HOURLY_FRAUD = gold("live_hourly_fraud")
LIVE_TOP_FRAUDS = gold("live_top_frauds")
SMALL_AMOUNT_WINDOWS = gold("small_amount_windows")


def start_hourly_fraud(
    payments: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain payment volume, fraud rate and fraud amount per hour of event time."""
    payment_metrics = payments.filter(F.col("time_sec").isNotNull()).select(
        "txn_id",
        elapsed_hour().alias("elapsed_hour"),
        flag(is_fraud()).alias("fraud_count"),
        F.coalesce(F.when(is_fraud(), F.col("amount")), F.lit(0.0)).alias(
            "fraud_amount"
        ),
    )
    deduplicated_df = first_arrivals(payment_metrics, ["txn_id"])
    increments = deduplicated_df.drop("txn_id").withColumn("total_txns", F.lit(1))

    def aggregate_by_hour(df: DataFrame) -> DataFrame:
        return add_up(df, "elapsed_hour").select(
            "elapsed_hour",
            "total_txns",
            "fraud_count",
            fraud_rate_pct(),
            "fraud_amount",
        )

    sink = fold_into(lake, LIVE_HOURLY_FRAUD, aggregate_by_hour)
    return start(increments, lake, LIVE_HOURLY_FRAUD, sink, "update", trigger_interval)


def start_top_frauds(
    payments: DataFrame,
    lake: Lake,
    top_n: int = TOP_N_FRAUDS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top N fraudulent payments by amount, including ties.

    The ranking is the only state needed: a duplicate of an evicted payment is evicted again.
    """
    frauds = payments.filter(is_fraud() & F.col("amount").isNotNull())

    def rank_top_frauds(df: DataFrame) -> DataFrame:
        return top_with_ties(df.distinct(), "amount", top_n, "amount_rank")

    sink = fold_into(lake, LIVE_TOP_FRAUDS, rank_top_frauds)
    candidates = frauds.select("txn_id", "time_sec", "amount")
    return start(candidates, lake, LIVE_TOP_FRAUDS, sink, "append", trigger_interval)


def start_small_amount_windows(
    deliveries: DataFrame,
    lake: Lake,
    slide_sec: int = 300,
    slides_per_window: int = 2,
    rules: FeatureRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the share of small payments per sliding window, which rises during card testing.

    A payment may be redelivered with a different amount, so its contributions to a window's total
    count and small-payment count are deduplicated separately, each counted when first seen.
    """
    last_window_start = F.floor(F.col("time_sec") / slide_sec) * slide_sec
    window_starts = F.array(
        *(last_window_start - i * slide_sec for i in range(slides_per_window))
    )
    windowed_df = (
        deliveries.filter(F.col("time_sec").isNotNull())
        .withColumn("window_start_sec", F.explode(window_starts))
        .withColumn(
            "small_txns", F.explode(F.sequence(F.lit(0), is_small_amount(rules)))
        )
        .select("window_start_sec", "txn_id", "small_txns")
    )
    increments = first_arrivals(windowed_df, windowed_df.columns).select(
        "window_start_sec", (1 - F.col("small_txns")).alias("total_txns"), "small_txns"
    )

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        small_share = F.col("small_txns") / F.col("total_txns")
        return add_up(df, "window_start_sec").withColumn("small_share", small_share)

    sink = fold_into(lake, SMALL_AMOUNT_WINDOWS, aggregate_by_window)
    return start(
        increments, lake, SMALL_AMOUNT_WINDOWS, sink, "update", trigger_interval
    )
