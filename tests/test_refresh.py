"""Tests for running a full refresh from CSV files and resuming it after a failure."""

import shutil
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, table_to_rows
from tests.failures import breaking_off
from tests.made_up import make_csv_text, make_separable_payments
from txnrisk import Lake, TrainingSettings, refresh
from txnrisk.operators.charts import CHARTED_TABLES
from txnrisk.plans.gold import KPI_TABLES, register_silver_view
from txnrisk.plans.reports import IMPORTANCE_CHART, KPI_CHARTS, read_export
from txnrisk.schema import SILVER_COLUMNS
from txnrisk.sources.files import HadoopFileSystem
from txnrisk.sources.lake import BRONZE, SILVER, IncompleteTableError, gold
from txnrisk.sources.landing import scan_text
from txnrisk.streaming.bronze import start_bronze_ingest

PAYMENTS = make_separable_payments()
SMALL_FOREST = TrainingSettings(trees=10, max_depth=4)
UP_TO_GOLD = ["bronze", "silver", "gold"]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("landing") / "payments.csv"
    path.write_text(make_csv_text(PAYMENTS))
    return str(path)


@pytest.fixture(scope="module")
def refreshed(spark, source, tmp_path_factory) -> Lake:
    return refresh(
        spark, source, str(tmp_path_factory.mktemp("lake")), settings=SMALL_FOREST
    )


def test_silver_is_partitioned_by_class_and_queryable_as_view(spark, refreshed):
    partition_dirs = sorted(
        path.name for path in Path(refreshed.path(SILVER)).glob("class_label=*")
    )
    assert partition_dirs == ["class_label=0", "class_label=1"]
    assert tuple(register_silver_view(refreshed).columns) == SILVER_COLUMNS
    weights_df = spark.sql(
        "SELECT sum(class_weight) FROM transactions GROUP BY class_label"
    )
    assert_same_rows(table_to_rows(weights_df), [(len(PAYMENTS) / 2,)] * 2)


def test_csv_exports_match_gold_tables(refreshed):
    export_names = {path.stem for path in Path(refreshed.path("exports")).glob("*.csv")}
    assert export_names == {*KPI_TABLES, "feature_importance"} - {
        "cumulative_fraud",
        "top_frauds",
    }
    for name in export_names:
        export_df = read_export(refreshed, name)
        gold_df = refreshed.read(gold(name))
        assert set(table_to_rows(export_df)) == set(table_to_rows(gold_df))


def test_refresh_writes_data_for_every_chart(refreshed):
    assert {row.chart for row in refreshed.read(KPI_CHARTS).collect()} == set(
        CHARTED_TABLES
    )
    assert refreshed.read(IMPORTANCE_CHART).filter("in_top_15").count() == 15


@pytest.mark.parametrize("table", [SILVER, gold("daily_fraud")])
def test_resumed_refresh_matches_uninterrupted_refresh(
    spark, source, refreshed, lake, table
):
    with breaking_off(HadoopFileSystem, "publish_text", lambda path, _: table in path):
        refresh(spark, source, lake.root, stages=UP_TO_GOLD)
    with pytest.raises(IncompleteTableError):
        lake.read(table)
    bronze_versions = lake.versions(BRONZE)

    refresh(spark, None, lake.root, stages=UP_TO_GOLD, resume=True)

    assert lake.versions(BRONZE) == bronze_versions
    for output_table in (SILVER, *map(gold, KPI_TABLES)):
        assert_same_rows(
            table_to_rows(lake.read(output_table)),
            table_to_rows(refreshed.read(output_table)),
        )


def test_resume_rebuilds_stale_tables_from_previous_refresh(
    spark, source, lake, tmp_path
):
    refresh(spark, source, lake.root, stages=["bronze", "silver"])
    new_source = tmp_path / "later.csv"
    new_source.write_text(make_csv_text(PAYMENTS[:100]))
    with breaking_off(Lake, "write", lambda *_: True):
        refresh(spark, str(new_source), lake.root, stages=["bronze", "silver"])
    refresh(spark, str(new_source), lake.root, stages=["bronze", "silver"], resume=True)
    assert lake.read(SILVER).count() == 100


def test_resume_detects_streaming_appends_to_bronze(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for batch_id in (1, 2):
        (landing_dir / f"{batch_id}.csv").write_text(make_csv_text(PAYMENTS[:10]))
        start_bronze_ingest(
            scan_text(spark.readStream, str(landing_dir)), lake
        ).awaitTermination()
        refresh(spark, None, lake.root, stages=["silver"], resume=True)
        assert lake.read(SILVER).count() == 10 * batch_id


def test_refresh_rejects_unknown_stages_and_missing_inputs(spark, lake):
    with pytest.raises(ValueError, match="unknown stages"):
        refresh(spark, None, lake.root, stages=["platinum"])
    with pytest.raises(ValueError, match="no CSV files"):
        refresh(spark, None, lake.root)
    with pytest.raises(IncompleteTableError):
        refresh(spark, None, lake.root, stages=["gold"])
