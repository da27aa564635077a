"""Store intermediate Parquet tables in the shared directory so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from txnrisk.cluster import new_scratch_path, setting
from txnrisk.sources.files import HadoopFileSystem

Materializer = Callable[[DataFrame], DataFrame]


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` to a new Parquet table and read it back.

    This truncates the lineage, so Spark can clean up the upstream shuffle files immediately.
    """
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark)
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    scratch_path = new_scratch_path(spark)
    with HadoopFileSystem(spark, scratch_path).own_folder(scratch_path) as folder:
        yield lambda rows: stored(rows, folder)
