"""Daily update job for an existing data lake."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.balancing import ClassCounts
from txnrisk.operators.label_history import build_label_periods
from txnrisk.plans.gold import build_gold
from txnrisk.plans.reports import export_reports, publish_charts
from txnrisk.plans.silver import merge
from txnrisk.sources.lake import Lake, expect_metric

LABEL_HISTORY = "silver/label_history"


def run_daily_update(lake: Lake, deliveries: DataFrame, reports: DataFrame) -> None:
    """Apply new payments, corrections and late labels to Silver, Gold, charts and exports.

    Corrections and labels also change historical metrics, so Gold is rebuilt from the merged Silver
    and reconciled against it. The job is idempotent and safe to rerun after a failure.
    """
    silver_counts = ClassCounts.of(merge(lake, deliveries, reports))

    def get_txn_and_fraud_totals(table: DataFrame) -> tuple[int, int]:
        totals = table.agg(F.sum("total_txns"), F.sum("fraud_count")).first()
        return tuple(total or 0 for total in totals)

    check_matches_silver = expect_metric(
        get_txn_and_fraud_totals, (silver_counts.total, silver_counts.fraud)
    )
    for table in build_gold(lake).values():
        if "total_txns" in table.columns:
            check_matches_silver(table)
    publish_charts(lake)
    export_reports(lake)


def build_label_history(
    lake: Lake, payments: DataFrame, reports: DataFrame
) -> DataFrame:
    """Overwrite the history table that tracks each payment's label over time."""
    return lake.write(LABEL_HISTORY, build_label_periods(payments, reports))
