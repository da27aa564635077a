"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import get_physical_plan
from txnrisk.operators import kpis as kpi_tables
from txnrisk.queries import (
    evaluation,
    ingestion,
    kpis,
    layers,
    merges,
    preparation,
    profiling,
)


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", scan))
        for scan in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (kpis.fraud_summary, {"amount", "class_label"}),
        (kpis.hourly_fraud, {"time_sec", "class_label"}),
        (kpis.daily_fraud, {"time_sec", "amount", "class_label"}),
        (kpis.amount_buckets, {"amount", "class_label"}),
        (kpis.night_vs_day, {"time_sec", "amount", "class_label"}),
        (kpis.cumulative_fraud, {"time_sec", "class_label"}),
        (kpis.fraud_segment_totals, {"time_sec", "amount", "class_label"}),
        (profiling.class_distribution, {"class_label"}),
        (evaluation.weighted_metrics, {"model_name", "class_label", "score"}),
        (merges.kpi_restatement, {"txn_id", "time_sec", "class_label"}),
    ],
)
def test_aggregations_use_single_scan_with_column_pruning(
    spark, small_dir, query, columns
):
    plan = get_physical_plan(query(spark, small_dir))
    assert get_scanned_columns(plan) == [columns]
    assert "partial_" in plan
    assert "Python" not in plan


def test_fraud_queries_use_partition_pruning(spark, small_dir):
    top_frauds_df = kpi_tables.top_frauds(layers.silver_build(spark, small_dir))
    for result_df in (layers.fraud_partition_read(spark, small_dir), top_frauds_df):
        plan = get_physical_plan(result_df)
        partition_filters = re.findall(r"PartitionFilters: .*class_label#\d+ = 1", plan)
        assert len(partition_filters) == len(get_scanned_columns(plan)) > 0


@pytest.mark.parametrize(
    "query",
    [
        preparation.oversample_fraud,
        preparation.random_split,
        preparation.standardized_features,
    ],
)
def test_row_level_transforms_avoid_shuffle_and_sort(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert len(get_scanned_columns(plan)) == 1
    assert not re.search("Exchange|Sort|Python", plan)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.auc_roc,
        evaluation.roc_pr_curve,
        kpis.card_testing_bursts,
        preparation.stratified_split,
    ],
)
def test_global_ordering_avoids_single_partition_and_cross_joins(
    spark, small_dir, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        get_physical_plan(query(spark, small_dir)),
    )


@pytest.fixture
def plans_behind(spark, small_dir, monkeypatch):
    """Return a function that captures the plans of a query's checkpoints, writes and result."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def parquet_spy(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    def capture_plans(query) -> list[str]:
        result_df = query(spark, small_dir)
        return [*plans, get_physical_plan(result_df)]

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return capture_plans


@pytest.mark.parametrize(
    ("query", "scans"), [(evaluation.auc_roc, 1), (kpis.amount_deciles, 2)]
)
def test_exact_ranking_stays_within_scan_limit(plans_behind, query, scans):
    assert (
        1
        <= sum(len(get_scanned_columns(plan)) for plan in plans_behind(query))
        <= scans
    )


def test_bronze_ingest_validates_lines_once_without_sort_or_shuffle(plans_behind):
    plans = plans_behind(ingestion.bronze_ingest)
    (validation_plan,) = (plan for plan in plans if "bad_number" in plan)
    assert "Exchange" not in validation_plan.replace("BroadcastExchange", "")
    assert not any("Sort" in plan for plan in plans)


def test_hourly_review_queue_pushes_down_filter_and_limits_before_shuffle(
    spark, small_dir
):
    plan = get_physical_plan(evaluation.hourly_review_queue(spark, small_dir))
    assert "EqualTo(model_name,random_forest)" in plan
    assert "row_number(), 10, Partial" in plan
