"""Queries that build the Silver and Gold layers and the report exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.features import is_fraud
from txnrisk.operators.features import add_features
from txnrisk.plans import reports
from txnrisk.plans.gold import build_gold, gold_inventory, write_kpis
from txnrisk.plans.incremental import apply_daily_loads
from txnrisk.plans.refresh import refresh
from txnrisk.plans.silver import build_silver
from txnrisk.queries.definitions import (
    CHECKED_LINES_CTE,
    CLASS_WEIGHT_EXPR,
    FRAUD_COUNT_EXPR,
    PAYMENTS_CTE,
    featured_sql,
)
from txnrisk.queries.kpis import GOLD_TABLES_CTE
from txnrisk.schema import SILVER_COLUMNS
from txnrisk.sources.lake import Lake, gold
from txnrisk.sources.tables import read_csv_lines, read_payments


def _build_lake_with_gold(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    write_kpis(lake, add_features(read_payments(spark, data_dir)))
    return lake


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from the payment history and return the stored table."""
    return build_silver(Lake.scratch(spark), read_payments(spark, data_dir))


SILVER_SQL = f"""
WITH {PAYMENTS_CTE}, weighted AS (SELECT *, {CLASS_WEIGHT_EXPR} FROM payments)
SELECT txn_id, {", ".join(SILVER_COLUMNS)} FROM weighted"""


def fraud_partition_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and read only its fraud rows using partition pruning."""
    columns = (
        "txn_id",
        "time_sec",
        "hour_of_day",
        "amount",
        "class_weight",
        "class_label",
    )
    return silver_build(spark, data_dir).filter(is_fraud()).select(*columns)


SILVER_FRAUDS_SQL = f"""
SELECT txn_id, time_sec, hour_of_day, amount, class_weight, class_label
FROM ({SILVER_SQL}) WHERE class_label = 1"""


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold, and return the row and fraud counts of each KPI table."""
    lake = Lake.scratch(spark)
    build_silver(lake, read_payments(spark, data_dir))
    build_gold(lake)
    return gold_inventory(lake)


GOLD_INVENTORY_SQL = f"""
WITH {PAYMENTS_CTE}, {GOLD_TABLES_CTE},
sizes(table_name, row_count) AS (
    SELECT 'fraud_summary', count(*) FROM fraud_summary
    UNION ALL SELECT 'hourly_fraud', count(*) FROM hourly_fraud
    UNION ALL SELECT 'daily_fraud', count(*) FROM daily_fraud
    UNION ALL SELECT 'amount_buckets', count(*) FROM amount_buckets
    UNION ALL SELECT 'night_vs_day', count(*) FROM night_vs_day
    UNION ALL SELECT 'cumulative_fraud', count(*) FROM cumulative_fraud
    UNION ALL SELECT 'top_frauds', count(*) FROM top_frauds)
SELECT *,
    if(table_name = 'top_frauds', row_count, (SELECT {FRAUD_COUNT_EXPR} FROM payments)) AS frauds_covered
FROM sizes"""


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh Gold incrementally by load date and return the daily fraud table."""
    lake = Lake.scratch(spark)
    apply_daily_loads(lake, read_payments(spark, data_dir))
    return lake.read(gold("daily_fraud"))


def report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the Gold summaries to CSV and return their numeric values in long format."""
    lake = _build_lake_with_gold(spark, data_dir)

    def unpivot_export(name: str) -> DataFrame:
        export_df = reports.read_export(lake, name)
        label_column, *value_columns = export_df.columns
        return export_df.select(
            F.lit(name).alias("export_name"),
            F.coalesce(F.col(label_column).cast("string"), F.lit("")).alias(
                "row_label"
            ),
            *(F.col(column).cast("double") for column in value_columns),
        ).unpivot(
            ["export_name", "row_label"], value_columns, "column_name", "cell_value"
        )

    return reduce(
        DataFrame.unionByName, map(unpivot_export, reports.export_reports(lake))
    )


EXPORTED_CELLS_SQL = f"WITH {PAYMENTS_CTE}, {GOLD_TABLES_CTE}" + " UNION ALL ".join(
    f"""
    FROM (SELECT '{table}' AS export_name, coalesce({label_column}::VARCHAR, '') AS row_label,
        COLUMNS(* EXCLUDE ({label_column}))::DOUBLE FROM {table})
    UNPIVOT INCLUDE NULLS (
        cell_value FOR column_name IN (COLUMNS(* EXCLUDE (export_name, row_label))))"""
    for table, label_column in (
        ("fraud_summary", "class_label"),
        ("hourly_fraud", "hour_of_day"),
        ("daily_fraud", "day_number"),
        ("amount_buckets", "amount_bucket"),
        ("night_vs_day", "time_of_day"),
    )
)


def chart_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold tables and return the data points for the five KPI charts."""
    return reports.read_chart_points(_build_lake_with_gold(spark, data_dir))


CHART_POINTS_SQL = f"""
WITH {PAYMENTS_CTE}, {GOLD_TABLES_CTE},
charted(chart, label, place, names, numbers) AS (
    SELECT 'fraud_summary', if(class_label = 0, 'Legitimate', 'Fraud'), class_label,
        ['total_transactions', 'pct_of_total'], [total_transactions, pct_of_total]
    FROM fraud_summary WHERE class_label IN (0, 1)
    UNION ALL SELECT 'hourly_fraud', hour_of_day::VARCHAR, hour_of_day,
        ['total_txns', 'fraud_rate_pct'], [total_txns, fraud_rate_pct] FROM hourly_fraud
    UNION ALL SELECT 'amount_buckets', amount_bucket, amount_bucket[1]::INTEGER,
        ['fraud_rate_pct'], [fraud_rate_pct] FROM amount_buckets
    UNION ALL SELECT 'night_vs_day', time_of_day, if(time_of_day LIKE 'Night%', 0, 1),
        ['fraud_count', 'fraud_rate_pct'], [fraud_count, fraud_rate_pct] FROM night_vs_day
    UNION ALL SELECT 'cumulative_fraud', hour_of_day::VARCHAR, hour_of_day,
        ['cumulative_frauds'], [cumulative_frauds] FROM cumulative_fraud),
points AS (
    SELECT chart, label, place, unnest(names) AS series, unnest(numbers) AS point_value
    FROM charted WHERE label IS NOT NULL)
SELECT chart, series, label AS point_label,
    (row_number() OVER (PARTITION BY chart, series ORDER BY place))::INTEGER AS point_order,
    point_value,
    chart = 'amount_buckets' AND point_value = max(point_value) OVER (PARTITION BY chart)
        AS is_highest_rate
FROM points"""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the landed CSV files and return the hourly fraud export."""
    lake = refresh(spark, read_csv_lines(spark, data_dir), Lake.scratch(spark).root)
    return reports.read_export(lake, "hourly_fraud")


LANDED_HOURLY_FRAUD_SQL = f"""
WITH {CHECKED_LINES_CTE}, {featured_sql("payments", "good_lines")}, {GOLD_TABLES_CTE} FROM hourly_fraud"""
