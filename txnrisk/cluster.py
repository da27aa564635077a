"""Cluster utilities for shared scratch space, caching, parallelism and concurrent jobs."""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_JOBS = 9

# Stack of previous values per overridden (session, config key), one entry per active context.
_FOUND_VALUES: dict[tuple[SparkSession, str], list[str | None]] = {}
_SETTINGS_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The config is optional only in local mode, which falls back to a temp directory deleted on exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="txnrisk-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/txnrisk-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block.

    If overrides from multiple threads overlap, the last to exit restores the original value.
    """
    with _SETTINGS_LOCK:
        saved_values = _FOUND_VALUES.setdefault((spark, key), [])
        saved_values.append(spark.conf.get(key, None))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            if (previous_value := saved_values.pop()) is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)
            if not saved_values:
                del _FOUND_VALUES[spark, key]


def get_task_count(spark: SparkSession) -> int:
    """Return the wide-stage task count: the max of shuffle partitions and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def coalesce_scan(rows: DataFrame) -> DataFrame:
    """Coalesce a scan with many file splits into a few waves of longer tasks, without a shuffle.

    Each sketch or histogram task emits a fixed-size partial aggregate. Coalescing makes the number
    of partial aggregates to merge scale with cluster size rather than table size.
    """
    return rows.coalesce(4 * get_task_count(rows.sparkSession))


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = _CONCURRENT_JOBS,
) -> dict[Item, Result]:
    """Run one Spark job per item concurrently and return the results keyed by item."""
    with ThreadPoolExecutor(min(at_once, _CONCURRENT_JOBS)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
