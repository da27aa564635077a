"""Apply late-arriving fraud reports, which label payments days or weeks after they occur."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.features import hour_of_day, is_labelled
from txnrisk.functions.measures import percent
from txnrisk.operators.joins import join_lookup
from txnrisk.schema import FRAUD


def get_latest_verdicts(reports: DataFrame) -> DataFrame:
    """Return the latest labelled report for each txn_id as a ``verdict`` struct.

    The struct sorts by reported_at, then report_id, so the greater verdict takes precedence.
    """
    labelled_reports = reports.filter(is_labelled() & F.col("txn_id").isNotNull())
    verdict = F.max(F.struct("reported_at", "report_id", "class_label"))
    return labelled_reports.groupBy("txn_id").agg(verdict.alias("verdict"))


def apply_reports(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Update each payment's class_label from its latest verdict, if any.

    Adds two columns: previous_label (the label at load time) and verdict. If they already exist,
    previous_label is preserved and verdict is only replaced by a later one. The operation is
    therefore idempotent, and reports can be applied in batches and in any order.
    """
    incoming = get_latest_verdicts(reports).withColumnRenamed("verdict", "incoming")
    if "verdict" not in payments.columns:
        null_verdict = F.lit(None).cast(incoming.schema["incoming"].dataType)
        payments = payments.withColumns(
            {"previous_label": F.col("class_label"), "verdict": null_verdict}
        )
    return (
        join_lookup(payments, incoming, "txn_id", "left")
        .withColumn("verdict", F.greatest("verdict", "incoming"))
        .withColumn("class_label", F.coalesce("verdict.class_label", "previous_label"))
        .drop("incoming")
    )


def find_unmatched_reports(reports: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the distinct reports whose txn_id is null or matches no payment."""
    reports = reports.distinct()
    reported_ids = reports.select("txn_id").dropna().distinct()
    matched_ids = join_lookup(
        payments.select("txn_id"), reported_ids, "txn_id", "left_semi"
    ).distinct()
    return join_lookup(reports, matched_ids, "txn_id", "left_anti").select(
        *reports.columns
    )


def hourly_restatement(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Count frauds by hour of day before and after the reports, plus those added and cleared."""
    was_fraud = F.col("previous_label").eqNullSafe(FRAUD)
    is_fraud_now = F.col("class_label").eqNullSafe(FRAUD)
    return (
        apply_reports(payments, reports)
        .groupBy(hour_of_day().alias("hour_of_day"))
        .agg(
            F.count("*").alias("total_txns"),
            F.count_if(was_fraud).alias("frauds_before"),
            F.count_if(is_fraud_now & ~was_fraud).alias("frauds_added"),
            F.count_if(was_fraud & ~is_fraud_now).alias("frauds_cleared"),
            F.count_if(is_fraud_now).alias("frauds_after"),
        )
        .withColumn(
            "fraud_rate_pct", percent(F.col("frauds_after"), F.col("total_txns"))
        )
    )
