"""Tests that incrementally updated Gold tables match a full rebuild."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, table_to_rows
from tests.failures import breaking_off
from tests.made_up import DAY, timestamp_at, create_df, payment
from tests.odd_tables import make_edge_case_payments
from txnrisk import FeatureRules, Lake
from txnrisk.plans.gold import build_gold
from txnrisk.plans.incremental import (
    list_applied_batches,
    apply_batch,
    apply_daily_loads,
)
from txnrisk.plans.silver import build_silver
from txnrisk.sources.files import HadoopFileSystem
from txnrisk.sources.lake import gold

PAYMENTS = make_edge_case_payments()
PAYMENTS_BEFORE_NOON = [
    row for row in PAYMENTS if row["ingestion_timestamp"] < timestamp_at(1.5 * DAY)
]
PAYMENTS_AFTER_NOON = [
    row for row in PAYMENTS if row["ingestion_timestamp"] >= timestamp_at(1.5 * DAY)
]


@pytest.fixture(scope="module")
def rebuilt(spark) -> dict[str, list[tuple]]:
    lake = Lake.scratch(spark)
    build_silver(lake, create_df(spark, PAYMENTS))
    return {name: table_to_rows(df) for name, df in build_gold(lake).items()}


def assert_gold_equals(lake: Lake, expected_tables: dict[str, list[tuple]]) -> None:
    for name, expected in expected_tables.items():
        assert_same_rows(table_to_rows(lake.read(gold(name))), expected)


def test_each_load_date_is_applied_exactly_once(spark, lake, rebuilt):
    first_day_rows = [
        row for row in PAYMENTS if row["ingestion_timestamp"] < timestamp_at(DAY)
    ]
    apply_daily_loads(lake, create_df(spark, first_day_rows))
    apply_daily_loads(lake, create_df(spark, PAYMENTS))

    fail_on_read_df = create_df(spark, PAYMENTS).filter(
        F.raise_error("read again").isNull()
    )
    apply_batch(lake, "2024-03-05", fail_on_read_df)

    assert list_applied_batches(lake) == ["2024-03-04", "2024-03-05", "2024-03-06"]
    assert_gold_equals(lake, rebuilt)


@pytest.mark.parametrize(
    "offered", [PAYMENTS, PAYMENTS_AFTER_NOON], ids=["all", "the rest"]
)
def test_update_after_partial_day_load_matches_full_rebuild(
    spark, lake, rebuilt, offered
):
    apply_daily_loads(lake, create_df(spark, PAYMENTS_BEFORE_NOON))
    apply_daily_loads(lake, create_df(spark, offered))
    assert_gold_equals(lake, rebuilt)


@pytest.mark.parametrize(
    "offered", [PAYMENTS, PAYMENTS_AFTER_NOON], ids=["all", "the rest"]
)
def test_update_after_full_build_preserves_history(spark, lake, rebuilt, offered):
    build_silver(lake, create_df(spark, PAYMENTS_BEFORE_NOON))
    build_gold(lake)
    apply_daily_loads(lake, create_df(spark, offered))
    assert_gold_equals(lake, rebuilt)


def test_unsafe_incremental_updates_are_rejected(spark, lake):
    lake.write(gold("daily_fraud"), spark.range(1))
    with pytest.raises(ValueError, match="no state"):
        apply_daily_loads(lake, create_df(spark, [payment(1)]))
    build_silver(lake, create_df(spark, [payment(1)]))
    build_gold(lake)
    with pytest.raises(ValueError, match="gained rows"):
        apply_daily_loads(lake, create_df(spark, [payment(1), payment(2)]))
    with pytest.raises(ValueError, match="other rules"):
        apply_daily_loads(
            lake, create_df(spark, [payment(1)]), FeatureRules(last_night_hour=3)
        )


@pytest.mark.parametrize("unfinished", ["/summary/", "gold/hourly_fraud/"])
def test_retrying_interrupted_batch_is_idempotent(spark, lake, rebuilt, unfinished):
    apply_batch(lake, "first", create_df(spark, PAYMENTS[:100]))
    with breaking_off(
        HadoopFileSystem, "publish_text", lambda path, _: unfinished in path
    ):
        apply_batch(lake, "second", create_df(spark, PAYMENTS[100:]))
    apply_batch(lake, "second", create_df(spark, PAYMENTS[100:]))
    assert_gold_equals(lake, rebuilt)
