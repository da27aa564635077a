"""Tests for fitting, saving and explaining small models on synthetic, separable payment data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_physical_plan, table_to_rows
from tests.made_up import (
    DAY,
    PREDICTIVE_COMPONENTS,
    create_df,
    make_separable_payments,
    payment,
    create_parquet_df,
)
from txnrisk import FeatureRules, TrainingSettings
from txnrisk.ml import experiments, explain, training
from txnrisk.ml.clustering import cluster_frauds
from txnrisk.ml.scaling import EmptyTrainingSetError, assemble_features, standardize
from txnrisk.ml.scoring import (
    add_probabilities,
    classify,
    fraud_probability,
    score_payments,
)
from txnrisk.operators.balancing import downsample_weighted
from txnrisk.operators.features import add_features
from txnrisk.operators.row_keys import with_row_key
from txnrisk.operators.splits import is_test, random_split
from txnrisk.plans.silver import to_silver_rows
from txnrisk.schema import DELIVERY_SCHEMA, PAYMENT_COLUMNS

PAYMENTS = make_separable_payments()
SMALL_FOREST = TrainingSettings(trees=20, max_depth=4)
RULES = FeatureRules(small_amount=25)
SUSPICIOUS = dict.fromkeys(PREDICTIVE_COMPONENTS, 4.0)


@pytest.mark.parametrize(
    ("classifier", "tolerance"),
    [(training.logistic_regression, 1e-12), (training.random_forest, 0)],
)
def test_batch_scores_match_mllib(spark, configure, classifier, tolerance):
    model = training.fit_on_all_rows(
        classifier(SMALL_FOREST), to_silver_rows(create_df(spark, PAYMENTS))
    )
    edge_cases = [
        payment(-1, v4=None),
        payment(-2, v4=1e300),
        payment(-3, v14=float("nan")),
    ]
    features_df = add_features(create_df(spark, PAYMENTS + edge_cases))
    expected = dict(
        classify(features_df, model).select("txn_id", fraud_probability()).collect()
    )

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    for input_df in (
        features_df,
        assemble_features(features_df).select("txn_id", "unscaled"),
    ):
        actual = dict(
            add_probabilities(input_df, {"score": model})
            .select("txn_id", "score")
            .collect()
        )
        assert actual == pytest.approx(expected, rel=0, abs=tolerance, nan_ok=True)


def test_backtest_scores_both_models_in_single_arrow_pass(spark):
    scored_df = experiments.backtest(
        add_features(create_df(spark, PAYMENTS)), settings=SMALL_FOREST
    )
    plan = get_physical_plan(scored_df.where("rf_probability > 0.5"))
    assert plan.count(") ArrowEvalPython") == 1
    assert "UDF(" not in plan


def test_backtest_does_not_leak_future_payments_into_training(spark, tmp_path):
    def get_probe_scores(subdir: str, future_rows: list[dict]) -> list[tuple]:
        first_day = [row for row in PAYMENTS if row["time_sec"] < DAY]
        payments_df = create_parquet_df(
            spark, tmp_path / subdir, [*first_day, payment(-1, DAY), *future_rows]
        )
        scored_df = experiments.backtest(
            add_features(payments_df), settings=SMALL_FOREST
        )
        return table_to_rows(
            scored_df.where("txn_id = -1").select("lr_probability", "rf_probability")
        )

    outliers = [
        payment(5000 + n, DAY + n, 1e6, class_label=1, v1=50.0) for n in range(300)
    ]
    assert_same_rows(get_probe_scores("wild", outliers), get_probe_scores("calm", []))


def test_downsampling_preserves_fraud_rows_and_class_weight_totals(spark):
    silver_df = with_row_key(to_silver_rows(create_df(spark, PAYMENTS)))
    sample_by_class = downsample_weighted(silver_df, 500, seed=1).groupBy("class_label")
    legit, fraud = sorted(
        table_to_rows(sample_by_class.agg(F.count("*"), F.sum("class_weight")))
    )
    assert fraud == (1, 60, pytest.approx(750))
    assert legit == (0, pytest.approx(440, rel=0.15), pytest.approx(750, rel=0.15))
    assert_same_rows(
        table_to_rows(downsample_weighted(silver_df, len(PAYMENTS), seed=1)),
        table_to_rows(silver_df),
    )


def test_downsampled_forest_is_evaluated_on_full_test_set(spark):
    silver_df = to_silver_rows(create_df(spark, PAYMENTS).select(*PAYMENT_COLUMNS))
    settings = replace(SMALL_FOREST, max_training_rows=200)
    results = experiments.compare_models(silver_df, settings).toPandas()
    assert (results.usable_rows == len(PAYMENTS)).all() and (
        results.auc_roc > 0.9
    ).all()
    assert (results.tp + results.fp + results.tn + results.fn).between(240, 360).all()


def test_clustering_warns_when_not_converged(spark, caplog):
    cluster_frauds(create_df(spark, PAYMENTS), starts=1, max_iterations=1)
    assert "had not converged" in caplog.text


def test_scaler_can_be_fit_on_training_set_only(spark, tmp_path):
    silver_df = to_silver_rows(create_parquet_df(spark, tmp_path, PAYMENTS))
    holdout = training.prepare_holdout(
        silver_df, replace(SMALL_FOREST, scale_on_train_only=True)
    )
    (train_mean,) = holdout.train.agg(F.avg("v1")).first()
    assert holdout.scaling.stages[1].mean[0] == pytest.approx(train_mean)


@pytest.mark.parametrize(
    "values", [[0.1], [0.1] * 7, [0.0, 0.0], [1.7e308, -1.7e308, 0.0]]
)
def test_feature_with_zero_or_non_finite_variance_scales_to_zero(spark, values):
    df = create_df(spark, [payment(1, v1=value) for value in values]).select("v1")
    assert table_to_rows(standardize(df, ["v1"])) == [(0.0,)] * len(values)


@pytest.mark.parametrize(
    "classifier", [training.logistic_regression, training.random_forest]
)
@pytest.mark.parametrize("label", [0, 1])
def test_single_class_model_always_predicts_that_class(spark, classifier, label):
    payments_df = create_df(
        spark, [payment(txn_id, class_label=label) for txn_id in range(9)]
    )
    model = training.fit_on_all_rows(
        classifier(SMALL_FOREST), to_silver_rows(payments_df)
    )
    assert set(
        table_to_rows(score_payments(payments_df, model).select("fraud_probability"))
    ) == {(label,)}
    batch_scored_df = add_probabilities(add_features(payments_df), {"score": model})
    assert set(table_to_rows(batch_scored_df.select("score"))) == {(label,)}


def test_training_raises_without_usable_rows(spark):
    unlabelled_df = to_silver_rows(create_df(spark, [payment(1, class_label=None)]))
    with pytest.raises(EmptyTrainingSetError):
        training.fit_on_all_rows(training.logistic_regression(), unlabelled_df)


def test_scoring_works_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    payments_df = create_df(spark, PAYMENTS)
    model = training.fit_on_all_rows(
        training.logistic_regression(), to_silver_rows(payments_df)
    )
    assert score_payments(payments_df, model).where("predicted_fraud = 1").count() > 0


def test_clustering_recovers_four_synthetic_fraud_patterns(spark):
    rows = [
        payment(n, amount=None, class_label=1, **{f"v{1 + n % 4}": 30.0})
        for n in range(120)
    ]
    excluded_rows = [*rows[:1] * 60, payment(200), payment(201, class_label=1, v9=None)]
    assignments = cluster_frauds(create_df(spark, rows + excluded_rows)).collect()
    assert len({(row.txn_id % 4, row.cluster_id) for row in assignments}) == 4
    assert [row.cluster_size for row in assignments] == [30] * 120


@pytest.mark.parametrize("frauds", [0, 1, 3])
def test_fewer_frauds_than_clusters_yields_singleton_clusters(spark, frauds):
    rows = [payment(txn_id, class_label=1) for txn_id in range(frauds)] * 2
    excluded_rows = [payment(8), payment(9, class_label=1, v1=None)]
    assignments_df = cluster_frauds(create_df(spark, rows + excluded_rows)).select(
        "txn_id", "cluster_size"
    )
    assert sorted(table_to_rows(assignments_df)) == [
        (txn_id, 1) for txn_id in range(frauds)
    ]
