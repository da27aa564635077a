"""Boundary-value tests for engineered features and shared measures."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, table_to_rows
from tests.made_up import create_df, payment
from txnrisk import FeatureRules, TrainingSettings
from txnrisk.functions.features import amount_bucket
from txnrisk.functions.measures import percent
from txnrisk.operators.features import (
    add_features,
    from_csv_names,
    to_csv_names,
    usable_rows,
)
from txnrisk.sources.small import create_small_df


def test_time_features_at_hour_night_and_day_boundaries(spark):
    expected = [
        (0, 0, 1, 1),
        (3599, 0, 1, 1),
        (3600, 1, 1, 1),
        (21599, 5, 1, 1),
        (21600, 6, 1, 0),
        (86399, 23, 1, 0),
        (86400, 0, 2, 1),
        (200000, 7, 2, 0),
        (None, None, 2, 0),
    ]
    features_df = add_features(
        create_df(spark, [payment(1, time_sec=row[0]) for row in expected])
    )
    assert (
        table_to_rows(
            features_df.select("time_sec", "hour_of_day", "day_number", "is_night")
        )
        == expected
    )


def test_amount_features_at_flag_and_bucket_boundaries(spark):
    expected = [
        (-1.0, None, 1, 0, "1. Under $10"),
        (-0.5, math.log(0.5), 1, 0, "1. Under $10"),
        (9.99, math.log(10.99), 1, 0, "1. Under $10"),
        (10.0, math.log(11), 0, 0, "2. $10 - $50"),
        (50.0, math.log(51), 0, 0, "3. $50 - $100"),
        (100.0, math.log(101), 0, 0, "4. $100 - $500"),
        (500.0, math.log(501), 0, 0, "5. $500 - $1000"),
        (1000.0, math.log(1001), 0, 0, "6. Over $1000"),
        (1000.01, math.log(1001.01), 0, 1, "6. Over $1000"),
        (None, None, 0, 0, "6. Over $1000"),
    ]
    features_df = add_features(
        create_df(spark, [payment(1, amount=row[0]) for row in expected])
    )
    columns = (
        "amount",
        "amount_log",
        "is_small_amount",
        "is_large_amount",
        amount_bucket(),
    )
    assert_same_rows(
        table_to_rows(features_df.select(*columns)), expected, ordered=True
    )


def test_thresholds_are_configurable(spark):
    overrides = {
        "small_amount": 25,
        "last_night_hour": 7,
        "amount_bands": [[30, "low"]],
    }
    rules = FeatureRules.from_json(overrides | {"top_band": "high"})
    features_df = add_features(
        create_df(spark, [payment(1, 25200, 20), payment(2, 28800, 30)]), rules
    )
    actual_df = features_df.select("is_night", "is_small_amount", amount_bucket(rules))
    assert table_to_rows(actual_df) == [(1, 1, "low"), (0, 0, "high")]


def test_invalid_settings_are_rejected():
    with pytest.raises(ValueError, match="must rise"):
        FeatureRules(amount_bands=((50, "first"), (10, "second")))
    with pytest.raises(ValueError, match="test_share"):
        TrainingSettings(test_share=20)


def test_only_labelled_and_complete_rows_are_usable(spark):
    valid_rows = [payment(1), payment(1), payment(2, amount=-0.99, class_label=1)]
    invalid_fields = [
        {"class_label": None},
        {"class_label": 2},
        {"amount": -1},
        {"amount": None},
    ]
    invalid_fields += [{"time_sec": None}, {"v28": None}]
    payments_df = create_df(
        spark, valid_rows + [payment(3, **fields) for fields in invalid_fields]
    )
    assert table_to_rows(usable_rows(payments_df).select("txn_id")) == [
        (1,),
        (1,),
        (2,),
    ]


def test_column_names_round_trip_through_csv_names(spark):
    payments_df = create_df(spark, [payment(1)])
    assert {"Time", "V28", "Amount", "Class"} <= set(to_csv_names(payments_df).columns)
    assert from_csv_names(to_csv_names(payments_df)).columns == payments_df.columns


def test_percentages_round_half_up_exactly_for_counts_of_any_size(spark):
    pairs = [
        (1, 3),
        (2, 3),
        (1, 2_000_000),
        (1, 2_000_001),
        (29, 128),
        (10**17 + 1, 3 * 10**17),
    ]
    counts_df = create_small_df(spark, [*pairs, (0, 0)], "part bigint, whole bigint")
    actual = [
        value
        for (value,) in table_to_rows(
            counts_df.select(percent(F.col("part"), F.col("whole")))
        )
    ]
    exact = (Decimal(100 * numerator) / denominator for numerator, denominator in pairs)
    assert actual == [
        *(float(x.quantize(Decimal("0.0001"), ROUND_HALF_UP)) for x in exact),
        None,
    ]
