"""Queries that merge late-arriving labels and the live feed into the payment history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import labels
from txnrisk.plans import daily
from txnrisk.plans.gold import build_gold
from txnrisk.plans.reports import read_export
from txnrisk.plans.silver import build_silver, merge_deliveries, merge_reports
from txnrisk.queries.definitions import (
    CLASS_WEIGHT_EXPR,
    FRAUD_COUNT_EXPR,
    featured_sql,
    percent_sql,
)
from txnrisk.queries.kpis import GOLD_TABLES_CTE
from txnrisk.sources.lake import Lake
from txnrisk.sources.tables import read_deliveries, read_payments, read_reports

# Exports with volume and fraud rate metrics, mapped to their row label column.
_RATE_EXPORTS = {
    "hourly_fraud": "hour_of_day",
    "daily_fraud": "day_number",
    "amount_buckets": "amount_bucket",
    "night_vs_day": "time_of_day",
}

_RELABELLED_CTE = """verdicts AS (
    FROM fraud_reports WHERE class_label IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reported_at DESC, report_id DESC) = 1),
relabelled AS (
    SELECT txn_id, time_sec, amount, payment.class_label AS previous_label,
        coalesce(verdicts.class_label, payment.class_label) AS class_label
    FROM card_transactions payment LEFT JOIN verdicts USING (txn_id))"""

LATEST_DELIVERIES_CTE = """latest AS (
    FROM new_transactions
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC) = 1)"""


def silver_label_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, merge the fraud reports, and return the previous and updated labels."""
    lake = Lake.scratch(spark)
    build_silver(lake, read_payments(spark, data_dir))
    merged_df = merge_reports(lake, read_reports(spark, data_dir))
    return merged_df.select(
        "txn_id", "amount", "previous_label", "class_label", "class_weight"
    )


RELABELLED_SILVER_SQL = f"""
WITH {_RELABELLED_CTE} SELECT txn_id, amount, previous_label, class_label, {CLASS_WEIGHT_EXPR}
FROM relabelled"""


def silver_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deduplicated Silver, upsert the live feed, and return each payment with its origin."""
    lake = Lake.scratch(spark)
    build_silver(lake, read_payments(spark, data_dir), drop_copies=True)
    return merge_deliveries(lake, read_deliveries(spark, data_dir)).select(
        *("txn_id", "origin", "time_sec", "hour_of_day", "day_number"),
        *("amount", "amount_log", "class_label"),
    )


UPSERTED_SILVER_SQL = f"""
WITH {LATEST_DELIVERIES_CTE},
history AS (SELECT DISTINCT txn_id, time_sec, amount, class_label FROM card_transactions),
merged AS (
    SELECT txn_id, 'history' AS origin, time_sec, amount, class_label
    FROM history ANTI JOIN latest USING (txn_id)
    UNION ALL
    SELECT latest.txn_id, if(history.txn_id IS NULL, 'new', 'corrected'),
        latest.time_sec, latest.amount, class_label
    FROM latest LEFT JOIN history ON latest.txn_id = history.txn_id),
{featured_sql("payments", "merged")}
SELECT txn_id, origin, time_sec, hour_of_day, day_number, amount, amount_log, class_label
FROM payments"""


def kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the previously published hourly KPIs after applying the fraud reports."""
    return labels.hourly_restatement(
        read_payments(spark, data_dir), read_reports(spark, data_dir)
    )


HOURLY_RESTATEMENT_SQL = f"""
WITH {_RELABELLED_CTE}, {featured_sql("payments", "relabelled")}
SELECT hour_of_day, count(*) AS total_txns, count(*) FILTER (previous_label = 1) AS frauds_before,
    count(*) FILTER (class_label = 1 AND previous_label IS DISTINCT FROM 1) AS frauds_added,
    count(*) FILTER (previous_label = 1 AND class_label = 0) AS frauds_cleared,
    {FRAUD_COUNT_EXPR} AS frauds_after, {percent_sql(FRAUD_COUNT_EXPR, "count(*)")} AS fraud_rate_pct
FROM payments GROUP BY hour_of_day"""


def daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lake, merge the live feed and fraud reports, and return the exported fraud rates."""
    lake = Lake.scratch(spark)
    build_silver(lake, read_payments(spark, data_dir), drop_copies=True)
    build_gold(lake)
    daily.run_daily_update(
        lake, read_deliveries(spark, data_dir), read_reports(spark, data_dir)
    )
    export_dfs = (
        read_export(lake, name).select(
            F.lit(name).alias("export_name"),
            F.coalesce(F.col(label_column).cast("string"), F.lit("")).alias(
                "row_label"
            ),
            *("total_txns", "fraud_count", "fraud_rate_pct"),
        )
        for name, label_column in _RATE_EXPORTS.items()
    )
    return reduce(DataFrame.unionByName, export_dfs)


UPDATED_RATES_SQL = f"""
WITH {_RELABELLED_CTE},
updated AS (
    SELECT txn_id, time_sec, amount,
        coalesce(verdicts.class_label, upserted.class_label) AS class_label
    FROM ({UPSERTED_SILVER_SQL}) upserted LEFT JOIN verdicts USING (txn_id)),
{featured_sql("payments", "updated")}, {GOLD_TABLES_CTE}""" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS export_name, coalesce({label_column}::VARCHAR, '') AS row_label,
        total_txns, fraud_count, fraud_rate_pct FROM {name}"""
    for name, label_column in _RATE_EXPORTS.items()
)


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each payment's label history with validity periods (SCD Type 2)."""
    payments_df = read_payments(spark, data_dir)
    reports_df = read_reports(spark, data_dir)
    return daily.build_label_history(Lake.scratch(spark), payments_df, reports_df)


LABEL_PERIODS_SQL = """
WITH loaded AS (SELECT DISTINCT txn_id, ingestion_timestamp, class_label FROM card_transactions),
decided AS (FROM fraud_reports WHERE class_label IN (0, 1)),
moments AS (
    SELECT txn_id, ingestion_timestamp AS valid_from, class_label AS own_label FROM loaded
    UNION SELECT txn_id, reported_at, loaded.class_label
    FROM loaded JOIN decided USING (txn_id) WHERE reported_at > ingestion_timestamp),
labelled AS (
    SELECT moments.txn_id, valid_from, coalesce(class_label, own_label) AS class_label, report_id
    FROM moments LEFT JOIN decided ON moments.txn_id = decided.txn_id AND reported_at <= valid_from
    QUALIFY row_number() OVER (
        PARTITION BY moments.txn_id, valid_from ORDER BY reported_at DESC, report_id DESC) = 1),
changes AS (
    FROM labelled QUALIFY class_label
        IS DISTINCT FROM lag(class_label, 1, -99) OVER (PARTITION BY txn_id ORDER BY valid_from))
SELECT txn_id, valid_from,
    lead(valid_from) OVER (PARTITION BY txn_id ORDER BY valid_from) AS valid_to,
    class_label, report_id
FROM changes"""
