"""Tests for models trained at their full default size and evaluated on held-out data."""

import math
from itertools import cycle

import numpy as np
import pandas as pd
import pytest

from tests.by_hand import auc, usable_payments
from tests.comparison import assert_same_rows
from tests.made_up import (
    DAY,
    PREDICTIVE_COMPONENTS,
    timestamp_at,
    make_csv_text,
    make_separable_payments,
    make_raw_line_rows,
    make_fraud_report,
    write_tables,
)
from txnrisk.queries import models
from txnrisk.schema import PCA_COLUMNS, MODEL_FEATURES, PAYMENT_COLUMNS

FEATURES = list(MODEL_FEATURES)
MIN_EXPECTED_AUC = 0.9


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write synthetic tables with separable fraud, plus duplicates, nulls and refunds."""
    rows = make_separable_payments(4000)
    defects = [
        {"v3": None},
        {"time_sec": None},
        {"amount": None},
        {"amount": -1},
        {"amount": -0.5},
    ]
    defects += [{"class_label": None}, {"class_label": 2}]
    for row, defect in zip(rows[::31], cycle(defects)):
        row.update(defect)
    history = rows[:3000]
    feed = [
        row | {"received_at": timestamp_at(2 * DAY + row["txn_id"])}
        for row in rows[3000:]
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        card_transactions=history + history[::40],
        txn_csv_lines=make_raw_line_rows(
            {"a.csv": make_csv_text(history + history[::40]).splitlines()}
        ),
        new_transactions=feed + feed[::40],
        fraud_reports=[
            make_fraud_report(row["txn_id"], row["txn_id"], row["class_label"])
            for row in feed
        ],
    )


@pytest.fixture(scope="module")
def usable(planted_dir) -> pd.DataFrame:
    return usable_payments(planted_dir)


def assert_holdout_fraction(holdout_count: int, total_count: int) -> None:
    assert abs(holdout_count - total_count / 5) <= 1.6 * math.sqrt(total_count)


def assert_same_evaluation_rows(results: pd.DataFrame, usable: pd.DataFrame) -> None:
    (fraud_count,), (legit_count,) = set(results.tp + results.fn), set(
        results.tn + results.fp
    )
    assert_holdout_fraction(fraud_count + legit_count, len(usable))
    assert (results.usable_rows == len(usable)).all()


@pytest.mark.parametrize("query", [models.model_build, models.logistic_predictions])
def test_models_score_only_holdout_rows_and_meet_min_auc(
    spark, planted_dir, usable, query
):
    predictions = query(spark, planted_dir).toPandas()
    assert_same_rows(
        zip(predictions.txn_id, predictions.class_label),
        zip(usable.txn_id, usable.class_label),
    )
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert_holdout_fraction(len(test), len(usable))
    assert train.fraud_probability.isna().all() and train.predicted_fraud.isna().all()
    assert (test.predicted_fraud == (test.fraud_probability > 0.5)).all()
    assert auc(test.class_label, test.fraud_probability) >= MIN_EXPECTED_AUC


@pytest.mark.parametrize("tables", ["planted_dir", "odd_dir"])
def test_logistic_loss_matches_newtons_method(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    coefficients = dict(models.logistic_coefficients(spark, data_dir).collect())
    payments = usable_payments(data_dir)
    scaled = (
        (payments[FEATURES] - payments[FEATURES].mean()) / payments[FEATURES].std()
    ).assign(intercept=1.0)
    x = scaled.values
    y = payments.class_label.values
    w = payments.weight.values / payments.weight.sum()
    penalty = 0.01 * (w @ (x - w @ x) ** 2)

    def loss(beta: np.ndarray) -> float:
        return w @ (np.logaddexp(0, x @ beta) - y * (x @ beta)) + penalty @ beta**2 / 2

    newton_beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ newton_beta))
        hessian = (x.T * (w * p * (1 - p))) @ x + np.diag(penalty)
        newton_beta -= np.linalg.solve(
            hessian, x.T @ (w * (p - y)) + penalty * newton_beta
        )

    assert list(coefficients) == list(scaled.columns)
    assert loss(np.array(list(coefficients.values()))) == pytest.approx(
        loss(newton_beta), rel=1e-3
    )


@pytest.mark.parametrize("tables", ["planted_dir", "medium_dir"])
def test_model_comparison_uses_same_evaluation_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    results = models.model_comparison(spark, data_dir).toPandas()
    assert sorted(results.model_name) == ["logistic_regression", "random_forest"]
    assert_same_evaluation_rows(results, usable_payments(data_dir))
    assert (results.auc_roc >= MIN_EXPECTED_AUC).all()


def test_both_models_reach_high_auc_on_large_dataset(spark, large_dir):
    assert usable_payments(large_dir).class_label.sum() >= 1000
    assert (models.model_comparison(spark, large_dir).toPandas().auc_roc >= 0.94).all()


def test_features_correlated_with_fraud_dominate_importance(spark, planted_dir, usable):
    ranked = (
        models.feature_importance(spark, planted_dir).toPandas().set_index("feature")
    )
    ranked = ranked.sort_values("importance_rank")
    assert ranked.importance_rank.tolist() == list(range(1, 34))
    assert ranked.importance.is_monotonic_decreasing
    assert ranked.importance.sum() == pytest.approx(1)
    assert ranked.in_top_15.tolist() == [True] * 15 + [False] * 18
    assert set(ranked.index[ranked.family == "PCA"]) == set(PCA_COLUMNS)
    most_correlated = (
        usable[FEATURES].corrwith(usable.class_label).abs().nlargest(10).index
    )
    assert ranked.importance[most_correlated].sum() > 0.5


def test_class_weighting_improves_recall_over_baseline(spark, planted_dir, usable):
    results = (
        models.imbalance_comparison(spark, planted_dir).toPandas().set_index("strategy")
    )
    assert_same_evaluation_rows(results, usable)
    assert (results.auc_roc >= MIN_EXPECTED_AUC).all()
    assert results.tp["weighted"] > results.tp["none"]

    fraud_count = usable.class_label.sum() - results.tp["none"] - results.fn["none"]
    legit_count = results.train_rows["none"] - fraud_count
    assert results.train_rows["oversampled"] == legit_count + fraud_count * (
        legit_count // (10 * fraud_count)
    )


def test_cross_validation_holds_out_each_row_once_per_l2_strength(
    spark, planted_dir, usable
):
    trials = models.logistic_cross_validation(spark, planted_dir).toPandas()
    by_strength = trials.groupby("l2_strength")
    assert by_strength.fold.agg(sorted).to_dict() == dict.fromkeys(
        (0.001, 0.01, 0.1), [1, 2, 3]
    )
    assert (by_strength.test_rows.sum() == len(usable)).all()
    assert (by_strength.test_frauds.sum() == usable.class_label.sum()).all()
    assert (
        np.ptp(trials.test_frauds) <= 1
        and np.ptp(trials.test_rows - trials.test_frauds) <= 1
    )
    assert np.allclose(trials.mean_auc, by_strength.auc_roc.transform("mean"))
    assert trials.mean_auc[trials.is_best].tolist() == [trials.mean_auc.max()] * 3
    assert trials.mean_auc.max() >= MIN_EXPECTED_AUC


def test_depth_search_selects_forest_with_highest_auc(spark, planted_dir, usable):
    results = models.forest_depth_search(spark, planted_dir).toPandas()
    assert sorted(results.max_depth) == [4, 7, 10]
    assert_same_evaluation_rows(results, usable)
    assert (
        results.auc_roc[results.is_best].item()
        == results.auc_roc.max()
        >= MIN_EXPECTED_AUC
    )


def test_next_day_backtest_meets_min_auc(spark, planted_dir, usable):
    predictions = models.next_day_backtest(spark, planted_dir).toPandas()
    assert sorted(predictions.txn_id) == sorted(usable.txn_id[usable.time_sec >= 86400])
    assert auc(predictions.class_label, predictions.lr_probability) >= MIN_EXPECTED_AUC
    assert auc(predictions.class_label, predictions.rf_probability) >= MIN_EXPECTED_AUC


def test_csv_model_trial_scores_only_holdout_rows(spark, planted_dir, usable):
    predictions = models.csv_model_trial(spark, planted_dir).toPandas()
    columns = list(PAYMENT_COLUMNS)
    assert_same_rows(
        predictions[columns].itertuples(False, None),
        usable[columns].itertuples(False, None),
    )
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert_holdout_fraction(len(test), len(usable))
    for column in ("lr_probability", "rf_probability"):
        assert (
            train[column].isna().all()
            and auc(test.class_label, test[column]) >= MIN_EXPECTED_AUC
        )


def test_each_flagged_payment_has_three_ranked_reasons(spark, planted_dir):
    reasons = (
        models.prediction_reasons(spark, planted_dir)
        .toPandas()
        .sort_values("reason_rank")
    )
    assert len(reasons) > 0 and (reasons.fraud_probability > 0.5).all()
    for _, payment_reasons in reasons.groupby("txn_id"):
        assert payment_reasons.reason_rank.tolist() == [1, 2, 3]
        assert payment_reasons.contribution.is_monotonic_decreasing
        assert payment_reasons.feature.iloc[0] in PREDICTIVE_COMPONENTS


def test_fraud_clusters_are_compact_converged_and_deterministic(spark, medium_dir):
    assignments = (
        models.fraud_pattern_clusters(spark, medium_dir).toPandas().set_index("txn_id")
    )
    payments = pd.read_parquet(
        f"{medium_dir}/card_transactions.parquet"
    ).drop_duplicates("txn_id")
    points = (
        payments[payments.class_label == 1]
        .set_index("txn_id")[list(PCA_COLUMNS)]
        .dropna()
    )
    assert sorted(assignments.index) == sorted(points.index)
    assert (
        assignments.cluster_size
        == assignments.cluster_id.map(assignments.cluster_id.value_counts())
    ).all()

    cluster_ids = assignments.cluster_id[points.index].values
    centroids = points.groupby(cluster_ids).mean().loc[range(4)].values
    squared_distances = ((points.values[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    total_sum_of_squares = ((points - points.mean()) ** 2).values.sum()
    assert (
        squared_distances[np.arange(len(cluster_ids)), cluster_ids].sum()
        <= 0.85 * total_sum_of_squares
    )

    rerun_assignments = (
        models.fraud_pattern_clusters(spark, medium_dir).toPandas().set_index("txn_id")
    )
    assert rerun_assignments.sort_index().equals(assignments.sort_index())
