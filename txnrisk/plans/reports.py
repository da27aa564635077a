"""Gold to reporting: CSV exports and chart data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.cluster import run_concurrently
from txnrisk.ml.explain import rank_importance
from txnrisk.operators.charts import CHARTED_TABLES, build_chart_points
from txnrisk.plans.gold_state import GoldState
from txnrisk.plans.models import FEATURE_IMPORTANCE
from txnrisk.sources.csv_export import write_csv_file
from txnrisk.sources.lake import Lake, expect_row_count, gold

KPI_CHARTS = "charts/kpi_points"
IMPORTANCE_CHART = "charts/feature_importance"


def export_path(lake: Lake, table_name: str) -> str:
    """Return the CSV export path for a Gold table."""
    return lake.path(f"exports/{table_name}.csv")


def export_reports(lake: Lake) -> list[str]:
    """Export each summary table as a single sorted CSV file and return the table names.

    Validates each file's row count. Feature importances are included once models are trained.
    """
    sort_keys = {
        "fraud_summary": ["class_label"],
        "hourly_fraud": ["hour_of_day"],
        "daily_fraud": ["day_number"],
        "amount_buckets": ["amount_bucket"],
        "night_vs_day": [
            F.col("time_of_day") != GoldState.read(lake).rules.night_label
        ],
    }
    if lake.is_complete(FEATURE_IMPORTANCE):
        sort_keys["feature_importance"] = [F.desc("importance"), "feature"]

    def export_table(name: str) -> None:
        df = (
            _read_current_importances(lake)
            if gold(name) == FEATURE_IMPORTANCE
            else lake.read(gold(name))
        )
        write_csv_file(df, export_path(lake, name), sort_keys[name])
        check = expect_row_count(df.count())
        check(read_export(lake, name))

    return list(run_concurrently(lake.spark, export_table, sort_keys))


def read_export(lake: Lake, table_name: str) -> DataFrame:
    """Read a CSV export using its Gold table's schema. A header mismatch fails the read."""
    return lake.spark.read.csv(
        export_path(lake, table_name),
        schema=lake.read(gold(table_name)).schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_chart_points(lake: Lake) -> DataFrame:
    """Return the data points for all KPI charts from the Gold tables."""
    tables = {name: lake.read(gold(name)) for name in CHARTED_TABLES}
    return build_chart_points(tables, GoldState.read(lake).rules)


def publish_charts(lake: Lake) -> dict[str, DataFrame]:
    """Write the chart data for KPIs and, once models are trained, for feature importance."""
    chart_tables = {KPI_CHARTS: read_chart_points(lake)}
    if lake.is_complete(FEATURE_IMPORTANCE):
        chart_tables[IMPORTANCE_CHART] = rank_importance(
            _read_current_importances(lake)
        )
    return lake.write_all(chart_tables)


def _read_current_importances(lake: Lake) -> DataFrame:
    """Return feature importances, or no rows if they predate Silver, to avoid stale reports."""
    importances = lake.read(FEATURE_IMPORTANCE)
    return importances if lake.is_current(FEATURE_IMPORTANCE) else importances.limit(0)
