"""Upsert the live feed, where a later delivery of a payment supersedes earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.cluster import materialize
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.ordering import latest_per_key


def filter_newer_deliveries(deliveries: DataFrame, target: DataFrame) -> DataFrame:
    """Return each payment's latest delivery, unless the target already has it or a later one.

    ``target`` has one row per txn_id, with the received_at of its last applied delivery, if any.
    Target-only columns are carried over, and are null for new payments. The target is filtered
    to the delivered txn_ids before the join, and its measurement columns are never read.
    """
    latest = latest_per_key(deliveries, "txn_id", ["received_at"])
    target_only_cols = [
        name for name in target.columns if name not in deliveries.columns
    ]
    existing = target.select(
        "txn_id", F.col("received_at").alias("_stored_at"), *target_only_cols
    )
    existing = join_lookup(
        existing, deliveries.select("txn_id").distinct(), "txn_id", "left_semi"
    )
    is_newer = F.col("_stored_at").isNull() | (
        F.col("received_at") > F.col("_stored_at")
    )
    return materialize(
        latest.join(existing, "txn_id", "left").filter(is_newer).drop("_stored_at")
    )


def upsert_rows(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``target`` with ``changes`` upserted by txn_id."""
    unchanged = join_lookup(target, changes.select("txn_id"), "txn_id", "left_anti")
    return unchanged.unionByName(changes)


def upsert_deliveries(payments: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Update existing payments, preserving their labels, and insert new ones unlabelled.

    ``payments`` has one row per txn_id. Two columns are added: origin (history, corrected or new)
    and the received_at of the applied delivery. Tracking received_at makes the upsert idempotent
    and allows deliveries to be applied in batches and in any order.
    """
    if "origin" not in payments.columns:
        payments = payments.withColumns(
            {"origin": F.lit("history"), "received_at": F.lit(None).cast("timestamp")}
        )
    origin = F.when(F.col("origin") != "new", "corrected").otherwise("new")
    changes = filter_newer_deliveries(deliveries, payments).withColumn("origin", origin)
    return upsert_rows(payments, changes)
