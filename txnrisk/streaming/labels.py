"""Join the fraud report stream to the live payment stream."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.cluster import run_concurrently, materialize, setting
from txnrisk.functions.clock import MICROS_PER_DAY, seconds_between, utc_date
from txnrisk.functions.features import SECONDS_PER_DAY, is_fraud
from txnrisk.operators.joins import join_lookup
from txnrisk.sources.lake import Lake
from txnrisk.streaming.dedup import first_arrivals
from txnrisk.streaming.runner import get_job_dir, start
from txnrisk.streaming.sinks import append_to

REPORT_MATCHES = "silver/report_matches"

DELIVERY_LOG = f"{get_job_dir(REPORT_MATCHES)}/deliveries"
REPORT_LOG = f"{get_job_dir(REPORT_MATCHES)}/reports"


def start_report_match(
    deliveries: DataFrame,
    reports: DataFrame,
    lake: Lake,
    max_delay_days: int = 30,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join deliveries to their subsequent fraud reports and append each match with its delay.

    Either side may arrive first, and arbitrarily late. A stream-stream join would need unbounded
    state on the executors and would send a hot key to a single task. Instead, each side is logged
    to date-partitioned Parquet, and each batch reads only the partitions its rows can match.
    """
    delivery_events = deliveries.select(
        "txn_id", F.col("received_at").alias("moment"), "amount"
    )
    report_events = reports.filter(is_fraud() & F.col("txn_id").isNotNull()).select(
        "txn_id", F.col("reported_at").alias("moment"), "report_id"
    )
    events = delivery_events.unionByName(report_events, allowMissingColumns=True)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_cols = {
            "date": utc_date("moment"),
            "batch_id": F.lit(batch_id).cast("long"),
        }
        batch_df = materialize(batch_df.withColumns(partition_cols))
        is_report = F.col("report_id").isNotNull()
        new_events = {
            DELIVERY_LOG: batch_df.filter(~is_report),
            REPORT_LOG: batch_df.filter(is_report),
        }
        # Stateful streaming disables adaptive query execution (AQE). The remaining steps are batch
        # operations and need AQE to split skewed join partitions.
        with setting(batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"):
            run_concurrently(
                lake.spark,
                lambda table: _append_by_date(lake, table, new_events[table]),
                new_events,
            )
            candidate_deliveries = _read_candidate_events(
                lake, DELIVERY_LOG, new_events[REPORT_LOG], range(-max_delay_days, 1)
            )
            candidate_reports = _read_candidate_events(
                lake, REPORT_LOG, new_events[DELIVERY_LOG], range(max_delay_days + 1)
            )
            prior_reports = candidate_reports.filter(F.col("batch_id") < batch_id)
            matches = _join_deliveries_to_reports(
                new_events[DELIVERY_LOG], prior_reports, max_delay_days
            ).unionByName(
                _join_deliveries_to_reports(
                    candidate_deliveries, new_events[REPORT_LOG], max_delay_days
                )
            )
            append_to(lake, REPORT_MATCHES)(matches, batch_id)

    deduplicated_events = first_arrivals(events, ["txn_id", "moment", "report_id"])
    return start(
        deduplicated_events,
        lake,
        REPORT_MATCHES,
        match_batch,
        "update",
        trigger_interval,
    )


def _append_by_date(lake: Lake, table: str, events: DataFrame) -> None:
    sorted_df = events.orderBy("date", "batch_id", "txn_id", "moment")
    lake.write_partitions(table, sorted_df, "date", "batch_id")


def _read_candidate_events(
    lake: Lake, table: str, events: DataFrame, day_offsets: Collection[int]
) -> DataFrame:
    """Read logged events for the payments in ``events``, at ``day_offsets`` from any event date."""
    (event_dates,) = events.agg(F.collect_set("date")).first()
    candidate_dates = {
        day + timedelta(offset) for day in event_dates for offset in day_offsets
    }
    logged_events = lake.read_partitions(
        table, lambda day: date.fromisoformat(day) in candidate_dates
    )
    return join_lookup(
        logged_events, events.select("txn_id").distinct(), "txn_id", "left_semi"
    )


def _join_deliveries_to_reports(
    deliveries: DataFrame, reports: DataFrame, max_delay_days: int
) -> DataFrame:
    """Join deliveries to reports filed up to ``max_delay_days`` later.

    The join key includes a time bucket to avoid comparing a payment's events that are far apart.
    """
    time_bucket = F.floor(
        F.unix_micros("moment") / ((max_delay_days + 1) * MICROS_PER_DAY)
    )
    deliveries = deliveries.select(
        "txn_id",
        time_bucket.alias("period"),
        F.col("moment").alias("received_at"),
        "amount",
    )
    reports = reports.select(
        *("txn_id", F.explode(F.array(time_bucket, time_bucket - 1)).alias("period")),
        *(F.col("moment").alias("reported_at"), "report_id"),
    )
    return (
        deliveries.join(reports, ["txn_id", "period"])
        .select(
            *("report_id", "received_at", "txn_id", "reported_at", "amount"),
            seconds_between("received_at", "reported_at").alias("delay_sec"),
        )
        .filter(F.col("delay_sec").between(0, max_delay_days * SECONDS_PER_DAY))
    )
