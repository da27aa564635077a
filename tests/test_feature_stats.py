"""Tests for rank statistics and correlations against NumPy and pandas reference values."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from txnrisk.operators.feature_stats import feature_correlations
from txnrisk.operators.two_samples import compare_distributions, compare_ranks

ROWS = 900


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    is_second_sample = rng.random(ROWS) < 0.2
    return pd.DataFrame(
        {
            "second": is_second_sample,
            "shifted": rng.normal(size=ROWS) + is_second_sample,
            "hot": np.where(
                rng.random(ROWS) < 0.4, 1.0, rng.normal(size=ROWS).round(1)
            ),
            "far": 1e9 + rng.normal(size=ROWS) - is_second_sample,
            "gaps": np.where(rng.random(ROWS) < 0.5, np.nan, rng.random(ROWS)),
            "constant": 0.1,
            "first_only": np.where(is_second_sample, np.nan, rng.random(ROWS)),
            "absent": np.nan,
        }
    )


@pytest.fixture
def rows(spark, table):
    return spark.createDataFrame(pa.Table.from_pandas(table)).repartition(5)


@pytest.mark.parametrize("bins_per_log", [1, 256])
def test_two_sample_statistics_match_reference_for_any_bin_count(
    rows, table, bins_per_log
):
    args = rows, rows.columns[1:], F.col("second"), bins_per_log
    distances_df = compare_distributions(*args).select("column_name", "ks_distance")
    stats_df = compare_ranks(*args).join(distances_df, "column_name")
    stats_by_column = {row.column_name: row for row in stats_df.collect()}

    for name in ("shifted", "hot", "far", "gaps"):
        first, second = (
            sample.dropna().values for _, sample in table.groupby("second")[name]
        )
        expected_auc = np.sign(np.subtract.outer(second, first)).mean() / 2 + 0.5
        expected_ks = max(
            abs((first <= x).mean() - (second <= x).mean())
            for x in table[name].dropna()
        )
        row = stats_by_column[name]
        assert (row.first_count, row.second_count) == (len(first), len(second))
        assert (row.first_mean, row.second_mean) == pytest.approx(
            (first.mean(), second.mean())
        )
        assert (row.auc_roc, row.ks_distance) == pytest.approx(
            (expected_auc, expected_ks), abs=1e-12
        )
        assert row.correlation == pytest.approx(
            table[name].corr(table.second), abs=1e-6
        )

    assert stats_by_column["constant"][-3:] == (None, 0.5, 0)
    assert stats_by_column["first_only"][-4:] == (None, None, None, None)
    assert stats_by_column["absent"][1:] == (0, 0, None, None, None, None, None)


def test_correlations_are_numerically_stable_with_large_offsets(rows, table):
    actual = feature_correlations(rows, ["shifted", "hot", "far", "constant"]).collect()
    assert len(actual) == 6
    for first_col, second_col, correlation in actual:
        if second_col == "constant":
            assert correlation is None
        else:
            assert correlation == pytest.approx(
                table[first_col].corr(table[second_col]), abs=1e-7
            )
