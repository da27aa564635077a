"""Labelled, ordered data points for the report's charts, built from the Gold KPI tables.

All chart datasets share one schema, so a dashboard can read them from a single table. Points have
an explicit sort column because Parquet does not preserve row order.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.features import is_fraud, is_legit
from txnrisk.functions.measures import over_all_groups
from txnrisk.settings import DEFAULT_RULES, FeatureRules

CHARTED_TABLES = (
    "fraud_summary",
    "hourly_fraud",
    "amount_buckets",
    "night_vs_day",
    "cumulative_fraud",
)


def _to_chart_points(
    gold_df: DataFrame,
    chart_name: str,
    series_cols: Sequence[str],
    label: Column,
    sort_key: Column,
    is_highest_rate: Column | bool = False,
) -> DataFrame:
    """Unpivot a Gold table to one point per row and series, dropping rows with a null label."""
    return (
        gold_df.filter(label.isNotNull())
        .select(
            label.cast("string").alias("point_label"),
            F.row_number().over(Window.orderBy(sort_key)).alias("point_order"),
            F.lit(is_highest_rate).alias("is_highest_rate"),
            *(F.col(name).cast("double") for name in series_cols),
        )
        .unpivot(
            ["point_label", "point_order", "is_highest_rate"],
            list(series_cols),
            "series",
            "point_value",
        )
        .select(
            F.lit(chart_name).alias("chart"),
            *("series", "point_label", "point_order", "point_value", "is_highest_rate"),
        )
    )


def class_share_chart_data(fraud_summary_df: DataFrame) -> DataFrame:
    """Return the payment count and percentage per class, with legitimate payments first."""
    class_name = F.when(is_legit(), "Legitimate").when(is_fraud(), "Fraud")
    series_cols = ["total_transactions", "pct_of_total"]
    return _to_chart_points(
        fraud_summary_df, "fraud_summary", series_cols, class_name, F.col("class_label")
    )


def hourly_chart_data(hourly_fraud_df: DataFrame) -> DataFrame:
    """Return transaction volume and fraud rate by hour of day."""
    hour = F.col("hour_of_day")
    return _to_chart_points(
        hourly_fraud_df, "hourly_fraud", ["total_txns", "fraud_rate_pct"], hour, hour
    )


def amount_bucket_chart_data(amount_buckets_df: DataFrame) -> DataFrame:
    """Return the fraud rate per amount bucket, flagging the highest rate."""
    bucket = F.col("amount_bucket")
    is_highest = F.col("fraud_rate_pct") == over_all_groups(F.max("fraud_rate_pct"))
    return _to_chart_points(
        amount_buckets_df,
        "amount_buckets",
        ["fraud_rate_pct"],
        bucket,
        bucket,
        is_highest,
    )


def night_vs_day_chart_data(
    night_vs_day_df: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return the fraud count and rate for night and day, in that order."""
    period = F.col("time_of_day")
    series_cols = ["fraud_count", "fraud_rate_pct"]
    return _to_chart_points(
        night_vs_day_df,
        "night_vs_day",
        series_cols,
        period,
        period != rules.night_label,
    )


def cumulative_chart_data(cumulative_fraud_df: DataFrame) -> DataFrame:
    """Return the cumulative fraud count by hour of day."""
    hour = F.col("hour_of_day")
    return _to_chart_points(
        cumulative_fraud_df, "cumulative_fraud", ["cumulative_frauds"], hour, hour
    )


def build_chart_points(
    gold_tables: Mapping[str, DataFrame], rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Union all five chart datasets, given the Gold tables keyed by name."""
    chart_dfs = (
        class_share_chart_data(gold_tables["fraud_summary"]),
        hourly_chart_data(gold_tables["hourly_fraud"]),
        amount_bucket_chart_data(gold_tables["amount_buckets"]),
        night_vs_day_chart_data(gold_tables["night_vs_day"], rules),
        cumulative_chart_data(gold_tables["cumulative_fraud"]),
    )
    return reduce(DataFrame.unionByName, chart_dfs)
