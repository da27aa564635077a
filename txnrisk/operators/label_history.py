"""Track payment label history (SCD Type 2), so past labels and metrics can be reproduced."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.clock import utc_hour
from txnrisk.functions.features import is_labelled
from txnrisk.operators.joins import join_lookup
from txnrisk.schema import INGESTION_TIMESTAMP
from txnrisk.sources.scratch import stored


def build_label_periods(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Build one row per payment and contiguous same-label period, as [valid_from, valid_to).

    History starts at ingestion with the payment's own label, unless an earlier report overrides
    it. After that the latest labelled report applies, with ties broken by highest report_id.
    report_id identifies the report that opened a period, if any. The last valid_to is null.
    """
    initial_labels = payments.select(
        "txn_id", F.col(INGESTION_TIMESTAMP).alias("valid_from"), "class_label"
    )
    labelled_reports = reports.filter(is_labelled())
    reported_ids = labelled_reports.select("txn_id").distinct()
    unreported = join_lookup(
        initial_labels, reported_ids, "txn_id", "left_anti"
    ).distinct()
    initial_events = stored(
        join_lookup(initial_labels, reported_ids, "txn_id", "left_semi").distinct()
    )

    report_events = join_lookup(
        labelled_reports, initial_events.drop("class_label"), "txn_id"
    ).withColumn("valid_from", F.greatest("valid_from", "reported_at"))
    latest = F.max(F.struct("reported_at", "report_id", "class_label")).alias("latest")
    events = initial_events.unionByName(
        report_events, allowMissingColumns=True
    ).groupBy("txn_id", "valid_from")
    events = _add_adjacent_value(events.agg(latest), "latest", "before", backwards=True)

    is_unchanged = F.col("latest.class_label").eqNullSafe(F.col("before.class_label"))
    changes = events.filter(F.col("before").isNull() | ~is_unchanged).drop("before")
    periods = _add_adjacent_value(
        changes, "valid_from", "valid_to", backwards=False
    ).select(
        "txn_id", "valid_from", "valid_to", "latest.class_label", "latest.report_id"
    )
    return periods.unionByName(unreported, allowMissingColumns=True)


def labels_as_of(periods: DataFrame, as_of: datetime) -> DataFrame:
    """Return the point-in-time label and report_id of each payment ingested by ``as_of``."""
    has_not_ended = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    active_periods = periods.filter((F.col("valid_from") <= as_of) & has_not_ended)
    return active_periods.select("txn_id", "class_label", "report_id")


def _add_adjacent_value(
    events: DataFrame, input_col: str, output_col: str, backwards: bool
) -> DataFrame:
    """Add ``output_col`` with the value of ``input_col`` in the payment's previous or next event.

    To limit skew, a window partition holds either one hour of a payment's events or one row per
    hour, rather than its full history.
    """
    sort_order = F.asc if backwards else F.desc
    partition_cols = ["txn_id", "hour"]
    events = stored(events.withColumn("hour", utc_hour("valid_from")))
    boundary_value = (F.max_by if backwards else F.min_by)(
        input_col, "valid_from"
    ).alias("edge")
    cross_hour_lag = F.lag("edge").over(
        Window.partitionBy("txn_id").orderBy(sort_order("hour"))
    )
    boundaries = (
        events.groupBy(partition_cols)
        .agg(boundary_value)
        .withColumn("edge", cross_hour_lag)
    )
    within_hour_lag = F.lag(input_col).over(
        Window.partitionBy(partition_cols).orderBy(sort_order("valid_from"))
    )
    with_adjacent = events.join(boundaries, partition_cols).withColumn(
        output_col, F.coalesce(within_hour_lag, "edge")
    )
    return with_adjacent.drop("hour", "edge")
