"""Tests for reports on small inputs, with expected results computed by hand rather than in SQL."""

import pytest

from tests.comparison import assert_same_rows, table_to_rows
from tests.made_up import (
    HOUR,
    timestamp_at,
    create_df,
    make_score_log_row,
    payment,
    make_fraud_report,
)
from txnrisk.operators import curves, evaluation, labels, patterns
from txnrisk.schema import LOGISTIC_REGRESSION, REPORT_SCHEMA, SCORE_SCHEMA


def test_burst_splits_only_when_gap_exceeds_60_seconds(spark):
    times = [0, 60, 120, 181, 182, 300, 300, 359]
    rows = [
        payment(n, time, amount=1, class_label=int(n == 1))
        for n, time in enumerate(times)
    ]
    rows += [rows[3], *(payment(20 + n, n, amount=10) for n in range(3))]
    bursts_df = patterns.card_testing_bursts(create_df(spark, rows))
    assert sorted(table_to_rows(bursts_df)) == [(1, 0, 120, 3, 1), (1, 300, 359, 3, 0)]


def test_baseline_window_spans_six_hours_including_empty_hours(spark):
    rows = [(0, 1), (0, 0), (0, None), (6, 1), (7, 0), (14, 0)]
    payments_df = create_df(
        spark, [payment(1, hour * HOUR, class_label=label) for hour, label in rows]
    )
    assert table_to_rows(patterns.fraud_timeline(payments_df)) == [
        (0, 3, 1, 33.3333, 1, None),
        (6, 1, 1, 100, 2, 33.3333),
        (7, 1, 0, 0, 2, 100),
        (14, 1, 0, 0, 2, None),
    ]


def test_model_disagreement_uses_latest_score_with_highest_as_tiebreaker(spark):
    scores = [
        make_score_log_row(1, 0.9, None, scored=0),
        make_score_log_row(1, 0.25, 1, scored=60),
        make_score_log_row(1, 0.5, 0, scored=60),
        make_score_log_row(1, 0.75, 0, LOGISTIC_REGRESSION),
        make_score_log_row(2, 0.6, 0),
        make_score_log_row(2, None, 1, LOGISTIC_REGRESSION),
    ]
    actual_df = evaluation.model_disagreement(create_df(spark, scores, SCORE_SCHEMA))
    assert_same_rows(
        table_to_rows(actual_df), [(1, 1, 0, 1, 0.25), (0, None, 1, 1, None)]
    )


def test_recall_threshold_meets_exact_target_and_includes_ties(spark):
    rows = [(score, 1) for score in (0.9, 0.8, 0.7, 0.6, 0.2)]
    rows += [(score, 0) for score in (0.7, 0.6, 0.3, 0.1)]
    scores_df = create_df(
        spark, [make_score_log_row(1, *row) for row in rows], SCORE_SCHEMA
    )
    actual_df = curves.recall_thresholds(scores_df, [80, 81]).drop("model_name")
    assert sorted(table_to_rows(actual_df)) == [
        (80, 0.6, 4, 2, 1, 0.8, 4 / 6),
        (81, 0.2, 5, 3, 0, 1, 5 / 8),
    ]


def test_score_of_one_falls_in_last_calibration_bin(spark):
    rows = [(0.0, 0), (0.1, 1), (0.9, 0), (1.0, 1), (0.95, None)]
    scores_df = create_df(
        spark, [make_score_log_row(1, *row) for row in rows], SCORE_SCHEMA
    )
    expected = [
        (0, 1, 0, 0, 0, 0),
        (1, 1, 1, 0.1, 1, 0.81),
        (9, 2, 1, 0.95, 0.5, 0.405),
    ]
    actual = sorted(table_to_rows(evaluation.calibration(scores_df).drop("model_name")))
    assert actual == [pytest.approx(row) for row in expected]


def test_restatement_counts_frauds_added_and_cleared_by_reports(spark):
    payments = [payment(1, class_label=None)] * 2 + [
        payment(2, class_label=1),
        payment(3),
    ]
    reports = [
        make_fraud_report(1, 1),
        make_fraud_report(2, 2, 1),
        make_fraud_report(3, 2, 0),
        make_fraud_report(4, 3, None),
        make_fraud_report(5, 9),
    ]
    actual_df = labels.hourly_restatement(
        create_df(spark, payments), create_df(spark, reports, REPORT_SCHEMA)
    )
    assert table_to_rows(actual_df) == [(0, 4, 1, 2, 1, 2, 50)]


def test_rescored_payment_is_ranked_only_in_latest_hour(spark):
    rows = [(1, 0.99, 0), (1, 0.1, HOUR), (4, 0.5, 60), (3, 0.5, HOUR - 1), (2, 0.4, 0)]
    scores = [
        make_score_log_row(txn_id, score, None, scored=scored_at)
        for txn_id, score, scored_at in rows
    ]
    top_scores_df = evaluation.top_scores_per_hour(
        create_df(spark, scores, SCORE_SCHEMA), places=2
    )
    assert sorted(table_to_rows(top_scores_df)) == [
        (timestamp_at(0), 1, 3, 0.5),
        (timestamp_at(0), 2, 4, 0.5),
        (timestamp_at(HOUR), 1, 1, 0.1),
    ]
