"""Manage the Bronze, Silver and Gold Parquet tables under a single root directory.

A table is a plain Parquet directory plus a small marker file. The marker is written after the
table has been read back and validated, and is removed when an overwrite begins. A table without a
marker is incomplete and cannot be read through the lake.

Every write assigns the table a new version. The marker also records the versions of its source
tables, which are used to detect staleness.
"""

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.cluster import run_concurrently, new_scratch_path
from txnrisk.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

BRONZE = "bronze/transactions_raw"
QUARANTINE = "bronze/quarantine"
SILVER = "silver/transactions_clean"

_VERIFIED_MARKER = "_VERIFIED"

TableCheck = Callable[[DataFrame], None]


class IncompleteTableError(RuntimeError):
    """The table is missing, or the job that wrote it did not finish."""


class VerificationError(RuntimeError):
    """The data read back from a table failed post-write validation."""


def gold(name: str) -> str:
    """Return the path of a Gold table relative to the lake root."""
    return f"gold/{name}"


def generate_version_id() -> str:
    """Generate a unique ID that sorts by creation time and is usable as a directory name."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def expect_metric(metric_fn: Callable[[DataFrame], Any], expected: Any) -> TableCheck:
    """Build a check that a metric of the written table equals the expected value."""

    def check(df: DataFrame) -> None:
        actual = metric_fn(df)
        if actual != expected:
            raise VerificationError(f"expected {expected}, but read back {actual}")

    return check


def expect_row_count(expected: int) -> TableCheck:
    """Build a check that the written table has the expected row count."""
    return expect_metric(lambda df: df.count(), expected)


class Lake:
    """Reads and writes tables by their path relative to the root, such as ``gold/hourly_fraud``.

    Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def path(self, table: str) -> str:
        """Return the full path of a table or file."""
        return f"{self.root}/{table}"

    def is_complete(self, table: str) -> bool:
        """Return whether the table was fully written and passed validation."""
        return self.files.exists(self._marker(table))

    def versions(self, *tables: str) -> dict[str, str | None]:
        """Return the current version of each table, or None for an incomplete table."""
        return {table: self._recorded(table).get("version") for table in tables}

    def sources(self, table: str) -> dict[str, str | None]:
        """Return the source table versions that a table was built from."""
        return self._recorded(table).get("sources", {})

    def is_current(self, table: str) -> bool:
        """Return whether the table is complete and its source versions are unchanged."""
        sources = self.sources(table)
        return self.is_complete(table) and sources == self.versions(*sources)

    def notes(self, table: str) -> dict[str, Any]:
        """Return the writer's custom metadata, or an empty dict if the table is incomplete."""
        return self._recorded(table).get("notes", {})

    def read(self, table: str) -> DataFrame:
        """Read a complete table with the column order and types it was written with."""
        metadata = self._description(table)
        if metadata.get("sources") and not self.is_current(table):
            log.warning(
                "%s is stale: a table that it was made from has changed since", table
            )
        schema = StructType.fromJson(metadata["schema"])
        return self._scan(metadata.get("location", table), schema)

    def read_partitions(
        self, table: str, predicate: Callable[[str], bool]
    ) -> DataFrame:
        """Read top-level partitions whose value matches ``predicate``, without listing the rest."""
        schema = StructType.fromJson(self._description(table)["schema"])
        base_path = self.path(table)
        names = (name for name in self.files.names_in(base_path) if "=" in name)
        paths = [
            f"{base_path}/{name}" for name in names if predicate(name.partition("=")[2])
        ]
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return (
            reader.parquet(*paths).select(*schema.names)
            if paths
            else self._no_rows(schema)
        )

    def write(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        check: TableCheck | None = None,
        notes: Mapping[str, Any] | None = None,
        sources: Mapping[str, str | None] | None = None,
    ) -> DataFrame:
        """Overwrite a table, then read it back, validate it with ``check`` and return it.

        ``sources`` holds the ``versions`` of the source tables, captured before reading them.
        """
        self._overwrite(table, rows, partition_by)
        return self._complete(
            table, rows.schema, check, notes=notes or {}, sources=sources or {}
        )

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        sources: Mapping[str, str | None] | None = None,
    ) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""

        def write_table(table: str) -> DataFrame:
            return self.write(table, tables[table], sources=sources)

        return run_concurrently(self.spark, write_table, tables)

    def write_partitions(self, table: str, rows: DataFrame, *partition_by: str) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        layout = {"grows_by": ", ".join(partition_by)}
        if self.is_complete(table) and self.notes(table) != layout:
            raise ValueError(
                f"{self.path(table)} is not kept in partitions by {partition_by}"
            )
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(table), mode="overwrite", partitionBy=partition_by)
        self._mark(table, rows.schema, notes=layout)

    def publish(
        self, table: str, rows: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Publish a new version of a table while keeping it readable.

        Writes alternate between two directories, and the marker switches to the new one once it is
        fully written. Readers of the previous version must finish before the next call.
        """
        locations = [f"published/{table}/{slot}" for slot in (0, 1)]
        inactive_location = locations[
            self._recorded(table).get("location") == locations[0]
        ]
        self._overwrite(inactive_location, rows)
        self._mark(table, rows.schema, notes=notes or {}, location=inactive_location)

    def adopt(
        self,
        table: str,
        source_dir: str,
        schema: StructType,
        check: TableCheck | None = None,
    ) -> DataFrame:
        """Overwrite a table by moving in the Parquet files from ``source_dir``, if any."""
        self._overwrite(table, self._no_rows(schema))

        def move_file(name: str) -> None:
            self.files.move(f"{source_dir}/{name}", f"{self.path(table)}/{name}")

        if self.files.exists(source_dir):
            run_concurrently(self.spark, move_file, self.files.names_in(source_dir))
        return self._complete(table, schema, check)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        check: TableCheck | None = None,
    ) -> DataFrame:
        """Replace a table with rows derived from that same table.

        The new version is staged and validated first. The old version stays readable until two
        renames swap them, and is then retained under ``superseded`` for rollback.
        """
        metadata = {"notes": self.notes(table), "sources": self.sources(table)}
        self.write(
            f"staged/{table}", rows, partition_by=partition_by, check=check, **metadata
        )
        if self.files.exists(self.path(table)):
            self.files.move(
                self.path(table),
                self.path(f"superseded/{table}/{generate_version_id()}"),
            )
        self.finish_replace(table)
        return self.read(table)

    def finish_replace(self, table: str) -> None:
        """Promote the staged version if a replacement stopped between its two renames."""
        staged_table = f"staged/{table}"
        if self.is_complete(staged_table) and not self.files.exists(self.path(table)):
            self.files.move(self.path(staged_table), self.path(table))
            self.spark.catalog.refreshByPath(self.path(table))

    def _marker(self, table: str) -> str:
        return f"{self.path(table)}/{_VERIFIED_MARKER}"

    def _no_rows(self, schema: StructType) -> DataFrame:
        columns = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        )
        return self.spark.range(0).select(*columns).limit(0)

    def _overwrite(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        writer = rows.write.option("partitionOverwriteMode", "static")
        writer.parquet(self.path(table), mode="overwrite", partitionBy=partition_by)

    def _complete(
        self, table: str, schema: StructType, check: TableCheck | None, **properties
    ) -> DataFrame:
        written_df = self._scan(table, schema)
        if check:
            check(written_df)
        self._mark(table, schema, **properties)
        log.info("stored %s", self.path(table))
        return written_df

    def _mark(self, table: str, schema: StructType, **properties) -> None:
        metadata = {
            "version": generate_version_id(),
            "schema": schema.jsonValue(),
            **properties,
        }
        self.files.publish_text(self._marker(table), json.dumps(metadata))

    def _recorded(self, table: str) -> dict[str, Any]:
        return self._description(table) if self.is_complete(table) else {}

    def _description(self, table: str) -> dict[str, Any]:
        if not self.is_complete(table):
            raise IncompleteTableError(f"{self.path(table)} is missing or incomplete")
        return json.loads(self.files.read_text(self._marker(table)))

    def _scan(self, table: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self.path(table))
        return df if df.columns == schema.names else df.select(*schema.names)
