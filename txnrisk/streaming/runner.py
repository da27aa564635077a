"""Start streaming jobs with their checkpoints stored in the lake."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from txnrisk.sources.lake import Lake

Sink = Callable[[DataFrame, int], None]

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the key count for progress metrics costs an extra lookup per row.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Changelog checkpointing reduces batch latency for long-running jobs. An availableNow job would
# stop before taking a snapshot, and would replay the entire changelog on every start.
_LONG_RUNNING_CONF = {
    **_STATE_STORE_CONF,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_job_dir(table: str) -> str:
    """Return the checkpoint and state directory of the job that writes to ``table``."""
    return f"state/streams/{table}"


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    stream_df: DataFrame,
    lake: Lake,
    table: str,
    sink: Sink,
    output_mode: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start the query for ``table``. The sink must be idempotent, as the last batch may replay."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(sink)
        .outputMode(output_mode)
        .trigger(**trigger)
        .option("checkpointLocation", lake.path(f"{get_job_dir(table)}/checkpoint"))
    )
    with _with_default_conf(
        stream_df.sparkSession,
        _LONG_RUNNING_CONF if trigger_interval else _STATE_STORE_CONF,
    ):
        return writer.start()
