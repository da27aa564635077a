"""Tests for ranks, running totals and quantile buckets against a full sort in Python."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, table_to_rows
from tests.made_up import create_df, payment
from tests.odd_tables import make_edge_case_payments
from txnrisk.operators.ordering import latest_per_key, running_totals, top_with_ties
from txnrisk.operators.tiles import amount_tiles
from txnrisk.sources.small import create_small_df


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_handle_range_boundaries_and_skew(spark, descending):
    rng = random.Random(0)
    values = (
        [1.0] * 500
        + [round(rng.gauss(0, 50), 1) for _ in range(1000)]
        + [-1e300, 1e300]
    )
    rows = [(rng.choice("ab"), value) for value in values]
    df = create_small_df(spark, rows, "name string, value double")

    result_df = running_totals(
        df, "value", {"rows": F.count("*")}, ["name"], descending
    )

    running_counts = Counter()
    group_sizes = Counter(name for name, _ in rows)
    expected = []
    for (name, value), count in sorted(Counter(rows).items(), reverse=descending):
        running_counts[name] += count
        expected.append((name, value, count, running_counts[name], group_sizes[name]))
    assert_same_rows(table_to_rows(result_df), expected)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([9, 8, 7, 6], [(9, 1), (8, 2), (7, 3)]),
        ([9, 9, 9, 8], [(9, 1)] * 3),
        ([9, 9, *[5] * 50, 4], [(9, 1)] * 2 + [(5, 3)] * 50),
        ([None, -3, None], [(-3, 1), (None, 2), (None, 2)]),
    ],
)
def test_top_with_ties_keeps_all_ties_and_leaves_rank_gaps(spark, values, expected):
    df = create_small_df(spark, [(value,) for value in values], "value int")
    assert_same_rows(table_to_rows(top_with_ties(df, "value", 3, "rank")), expected)


def test_latest_per_key_keeps_latest_row_including_nulls(spark):
    rows = [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 0, "only")]
    df = create_small_df(spark, rows, "key int, moment int, name string")
    assert set(table_to_rows(latest_per_key(df, "key", ["moment"]))) == {
        (1, 2, None),
        (2, 0, "only"),
    }


@pytest.mark.parametrize(
    ("rows", "tiles"),
    [
        pytest.param(make_edge_case_payments(), 7, id="odd rows"),
        pytest.param(
            [payment(n, amount=n % 2, class_label=1) for n in range(3)], 10, id="few"
        ),
        pytest.param(
            [payment(n, class_label=n % 3 % 2) for n in range(53)], 4, id="one amount"
        ),
        pytest.param([payment(1, class_label=1)] * 23, 5, id="one payment"),
    ],
)
def test_amount_tiles_match_ntile_over_sorted_payments(spark, rows, tiles):
    rows_with_amount = [row for row in rows if row["amount"] is not None]
    sorted_rows = sorted(
        rows_with_amount, key=lambda row: (row["amount"], row["txn_id"])
    )
    expected = [
        (
            tile_number,
            len(tile),
            sum(row["class_label"] == 1 for row in tile),
            tile[-1]["amount"],
        )
        for tile_number, tile in enumerate(np.array_split(sorted_rows, tiles), start=1)
        if len(tile)
    ]
    result_df = amount_tiles(create_df(spark, rows), tiles)
    assert (
        table_to_rows(
            result_df.select("tile", "total_txns", "fraud_count", "max_amount")
        )
        == expected
    )
