"""Tests that approximate results stay within their stated error bounds of the exact values."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import table_to_rows
from tests.made_up import create_df, make_score_log_row
from txnrisk.operators import curves, sketches
from txnrisk.queries import evaluation, kpis, profiling
from txnrisk.schema import SCORE_SCHEMA

RANK_ERROR = 0.001


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def payments(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/card_transactions.parquet")


def assert_is_quantile(estimate: float, values: pd.Series, probability: float) -> None:
    assert (values == estimate).any()
    assert (values < estimate).sum() <= (probability + RANK_ERROR) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - RANK_ERROR) * len(values) - 1


def test_quantiles_per_class(spark, data_dir, payments):
    actual = (
        profiling.column_quantiles_approx(spark, data_dir)
        .fillna(-1, "class_label")
        .collect()
    )
    payments_by_class = dict(list(payments.groupby(payments.class_label.fillna(-1))))
    assert (
        len({row[:3] for row in actual})
        == len(actual)
        == len(payments_by_class) * 29 * 5
    )
    for row in actual:
        values = payments_by_class[row.class_label][row.column_name].dropna()
        assert row.value_count == len(values)
        assert_is_quantile(row.estimate, values, row.percentile / 100)


def test_all_null_column_has_null_quantiles_and_zero_distinct_count(spark):
    df = spark.range(5).select(
        F.lit(0).alias("class_label"), F.expr("double(NULL) AS amount")
    )
    quantiles_df = sketches.class_quantiles(df, ["amount"], percentiles=[50])
    assert table_to_rows(quantiles_df) == [(0, "amount", 50, 0, None)]
    counts_df = sketches.distinct_counts(df)
    assert set(table_to_rows(counts_df)) == {("class_label", 5, 1), ("amount", 0, 0)}


def test_distinct_counts(spark, data_dir, payments):
    actual = profiling.distinct_counts_approx(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(payments.columns)
    for row in actual:
        values = payments[row.column_name]
        assert row.value_count == values.count()
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.05, abs=2)


def test_frequent_amounts(spark, data_dir, payments):
    actual = profiling.frequent_amounts_approx(spark, data_dir).collect()
    counts = payments.amount.value_counts()
    total = payments.amount.count()
    reported_amounts = {row.amount for row in actual}
    assert set(counts.index[counts >= 0.005 * total]) <= reported_amounts
    assert set(counts.index[counts >= 0.004 * total]) >= reported_amounts
    for row in actual:
        assert abs(row.estimated_count - counts[row.amount]) <= 0.001 * total
        assert row.is_small_amount == (row.amount < 10)


def test_approximate_decile_buckets_have_exact_counts(spark, data_dir, payments):
    buckets = sorted(kpis.amount_deciles_approx(spark, data_dir).collect())
    amounts = payments.amount.dropna()
    lower_edge = -np.inf
    assert [bucket.decile for bucket in buckets] == (
        list(range(1, 11)) if len(amounts) else []
    )
    for bucket in buckets:
        assert_is_quantile(bucket.upper_edge, amounts, bucket.decile / 10)
        bucket_pdf = payments[
            (payments.amount > lower_edge) & (payments.amount <= bucket.upper_edge)
        ]
        assert (bucket.total_txns, bucket.fraud_count) == (
            len(bucket_pdf),
            (bucket_pdf.class_label == 1).sum(),
        )
        assert (bucket.fraud_rate_pct is None) == bucket_pdf.empty
        lower_edge = bucket.upper_edge
    assert sum(bucket.total_txns for bucket in buckets) == len(amounts)


def test_estimated_auc(spark, data_dir):
    exact = sorted(evaluation.auc_roc(spark, data_dir).collect())
    estimated = sorted(evaluation.auc_roc_approx(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row.auc_roc for row in estimated] == [
        pytest.approx(row.auc_roc, abs=0.005) for row in exact
    ]


def test_estimated_auc_meets_tolerance_when_scores_share_a_histogram_bin(spark):
    rng = random.Random(0)
    clustered_scores = [
        make_score_log_row(n, 0.3 + (n % 2 + rng.random()) * 1e-9, n % 2)
        for n in range(200)
    ]
    assert (
        curves.estimated_auc(create_df(spark, clustered_scores, SCORE_SCHEMA))
        .first()
        .auc_roc
        == 1
    )
