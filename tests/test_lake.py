"""Tests for lake storage, ensuring that partial writes are never treated as complete."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.comparison import table_to_rows
from tests.failures import breaking_off
from txnrisk.cluster import materialize, new_scratch_path
from txnrisk.sources.csv_export import write_csv_file
from txnrisk.sources.files import HadoopFileSystem
from txnrisk.sources.lake import (
    IncompleteTableError,
    VerificationError,
    expect_row_count,
)
from txnrisk.sources.small import collect_small, create_small_df

TABLE = "gold/numbers"


def test_partitioned_write_preserves_column_order_types_and_nulls(spark, lake):
    df = create_small_df(spark, [(None, "a"), (1, "b")], "part bigint, name string")
    lake.write(TABLE, df, partition_by="part", notes={"kind": "example"})
    assert lake.read(TABLE).dtypes == df.dtypes
    assert set(table_to_rows(lake.read(TABLE))) == {(None, "a"), (1, "b")}
    assert lake.notes(TABLE) == {"kind": "example"}


def test_table_is_unreadable_after_failed_verification(spark, lake):
    lake.write(TABLE, spark.range(3))
    with pytest.raises(VerificationError):
        lake.write(TABLE, spark.range(2), check=expect_row_count(3))
    with pytest.raises(IncompleteTableError):
        lake.read(TABLE)


def test_partition_overwrite_preserves_other_partitions(spark, lake):
    for part, name in [(1, "old"), (2, "kept"), (1, "new")]:
        df = create_small_df(spark, [(part, name)], "part int, name string")
        lake.write_partitions(TABLE, df, "part")
    assert sorted(table_to_rows(lake.read(TABLE))) == [(1, "new"), (2, "kept")]


def test_write_partitions_rejects_unpartitioned_table(spark, lake):
    lake.write(TABLE, spark.range(3))
    with pytest.raises(ValueError, match="not kept in partitions"):
        lake.write_partitions(
            TABLE, spark.range(3).withColumn("part", F.lit(1)), "part"
        )


def test_table_is_stale_after_any_source_write(spark, lake):
    partition_df = spark.range(3).withColumn("part", F.lit(1))
    lake.write_partitions("bronze/source", partition_df, "part")
    lake.write(TABLE, spark.range(3), sources=lake.versions("bronze/source"))
    assert lake.is_current(TABLE)
    lake.write_partitions("bronze/source", partition_df, "part")
    assert lake.is_complete(TABLE) and not lake.is_current(TABLE)


def test_table_remains_readable_during_publish(spark, lake):
    lake.publish(TABLE, spark.range(1))
    snapshot_df = lake.read(TABLE)
    with breaking_off(HadoopFileSystem, "publish_text", lambda *_: True):
        lake.publish(TABLE, spark.range(2))
    assert lake.read(TABLE).count() == 1
    lake.publish(TABLE, spark.range(3))
    assert (snapshot_df.count(), lake.read(TABLE).count()) == (1, 3)


def test_marker_is_overwritten_when_plain_rename_fails(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = str(tmp_path / "marker")
    fs.publish_text(path, "old")
    fs._system = Mock(wraps=fs._system, rename=lambda *_: False)
    fs.publish_text(path, "newer")
    assert fs.read_text(path) == "newer"


def test_failed_replace_leaves_previous_version_readable(spark, lake):
    stored_df = lake.write(TABLE, spark.range(3))
    with pytest.raises(VerificationError):
        lake.replace(TABLE, stored_df.filter("id > 0"), check=expect_row_count(3))
    lake.finish_replace(TABLE)
    assert lake.read(TABLE).count() == 3


def test_replace_recovers_from_failure_between_renames(spark, lake):
    stored_df = lake.write(TABLE, spark.range(3))
    with breaking_off(
        HadoopFileSystem, "move", lambda _, target: target == lake.path(TABLE)
    ):
        lake.replace(TABLE, stored_df.filter("id > 0"))
    assert not lake.is_complete(TABLE)
    lake.finish_replace(TABLE)
    assert sorted(table_to_rows(lake.read(TABLE))) == [(1,), (2,)]


def test_csv_export_writes_single_sorted_file_without_scientific_notation(
    spark, tmp_path
):
    target = tmp_path / "totals.csv"
    target.write_text("an older and longer export\n" * 9)
    rows = [(1, 25102462.04), (None, 0.0001), (0, None)]
    write_csv_file(
        create_small_df(spark, rows, "label int, total double"), str(target), ["label"]
    )
    assert target.read_text().splitlines() == [
        "label,total",
        ",0.0001",
        "0,",
        "1,25102462.04",
    ]
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["totals.csv"]


def test_collect_small_enforces_row_limit(spark):
    assert len(collect_small(spark.range(5), max_rows=5)) == 5
    with pytest.raises(ValueError, match="more than 5 rows"):
        collect_small(spark.range(6), max_rows=5)


def test_intermediate_results_use_session_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_scratch_path(spark)).parent == checkpoint_dir
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert materialize(spark.range(5)).count() == 5
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
