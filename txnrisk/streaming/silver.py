"""Maintain a Silver table from the live feed, with one row per payment.

Each batch only appends its rows to a changelog, so its cost is independent of the table size.
Readers merge recent changes into the latest snapshot (merge-on-read). A new snapshot is written
once the changes have as many rows as the current one, which keeps write amplification constant.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from txnrisk.operators.deliveries import filter_newer_deliveries, upsert_rows
from txnrisk.operators.features import add_features
from txnrisk.operators.ordering import latest_per_key
from txnrisk.settings import DEFAULT_RULES, FeatureRules
from txnrisk.sources.lake import Lake
from txnrisk.streaming.runner import start
from txnrisk.streaming.sinks import append_to

LIVE_SILVER = "silver/live_transactions"
LIVE_CHANGES = f"{LIVE_SILVER}/changes"
LIVE_SNAPSHOT = f"{LIVE_SILVER}/snapshot"


def start_live_silver(
    deliveries: DataFrame,
    lake: Lake,
    rules: FeatureRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
    compact_every: int = 16,
) -> StreamingQuery:
    """Upsert each payment's latest delivery with its engineered features.

    Every ``compact_every`` batches, check whether to compact the changes into a new snapshot.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = latest_per_key(batch_df, "txn_id", ["received_at"])
        append_to(lake, LIVE_CHANGES)(add_features(latest_df, rules), batch_id)
        if (batch_id + 1) % compact_every == 0 and _snapshot_is_due(lake):
            sorted_df = read_live_silver(lake).orderBy("txn_id")
            lake.publish(LIVE_SNAPSHOT, sorted_df, notes={"through_batch": batch_id})

    return start(
        deliveries, lake, LIVE_SILVER, upsert_batch, "append", trigger_interval
    )


def read_live_silver(lake: Lake) -> DataFrame:
    """Return the latest delivery for each payment, with its features."""
    recent_changes = _read_recent_changes(lake)
    if not lake.is_complete(LIVE_SNAPSHOT):
        return latest_per_key(recent_changes, "txn_id", ["received_at"])
    snapshot = lake.read(LIVE_SNAPSHOT)
    return upsert_rows(snapshot, filter_newer_deliveries(recent_changes, snapshot))


def _read_recent_changes(lake: Lake) -> DataFrame:
    snapshot_batch_id = lake.notes(LIVE_SNAPSHOT).get("through_batch", -1)
    changes = lake.read_partitions(
        LIVE_CHANGES, lambda batch_id: int(batch_id) > snapshot_batch_id
    )
    return changes.drop("batch_id")


def _snapshot_is_due(lake: Lake) -> bool:
    if not lake.is_complete(LIVE_SNAPSHOT):
        return True
    return _read_recent_changes(lake).count() >= lake.read(LIVE_SNAPSHOT).count()
