"""Tests for model metrics against MLlib evaluators and hand-computed values."""

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from tests.comparison import table_to_rows
from tests.made_up import create_df, make_score_log_row
from tests.odd_tables import make_edge_case_scores
from txnrisk.ml.experiments import compute_model_metrics
from txnrisk.operators import curves
from txnrisk.operators.evaluation import filter_labelled_scores
from txnrisk.schema import RANDOM_FOREST, SCORE_SCHEMA


def test_single_pass_metrics_match_mllib_evaluators(spark):
    scores_df = create_df(spark, make_edge_case_scores(), SCORE_SCHEMA).filter(
        F.col("model_name") == RANDOM_FOREST
    )
    metrics = compute_model_metrics(scores_df, usable_row_count=0).first()
    predictions_df = filter_labelled_scores(scores_df).select(
        F.col("class_label").cast("double").alias("label"),
        F.col("score").alias("rawPrediction"),
        (F.col("score") > 0.5).cast("double").alias("prediction"),
    )
    evaluators = {
        "auc_roc": BinaryClassificationEvaluator(numBins=0),
        "weighted_f1": MulticlassClassificationEvaluator(metricName="f1"),
        "weighted_precision": MulticlassClassificationEvaluator(
            metricName="weightedPrecision"
        ),
        "weighted_recall": MulticlassClassificationEvaluator(
            metricName="weightedRecall"
        ),
        "fraud_recall": MulticlassClassificationEvaluator(
            metricName="recallByLabel", metricLabel=1
        ),
    }
    for name, evaluator in evaluators.items():
        assert metrics[name] == pytest.approx(evaluator.evaluate(predictions_df)), name


def test_constant_scores_give_chance_level_metrics(spark):
    tied_df = create_df(
        spark, [make_score_log_row(n, 0.3, int(n < 2)) for n in range(10)], SCORE_SCHEMA
    )
    assert curves.exact_auc(tied_df).first().auc_roc == 0.5
    assert table_to_rows(curves.average_precision(tied_df)) == [
        (RANDOM_FOREST, 2, 0.2, 0.2)
    ]


@pytest.mark.parametrize(
    ("alert_cost", "expected"),
    [
        (101, (None, 0, 0, 2, 112, 0)),
        (100, (None, 0, 0, 2, 112, 0)),
        (5, (0.9, 1, 1, 1, 17.0, 95.0)),
        (4, (0.9, 1, 1, 1, 16.0, 96.0)),
        (1, (0.4, 4, 2, 0, 4, 108)),
    ],
)
def test_lower_alert_cost_lowers_min_cost_threshold(spark, alert_cost, expected):
    rows = [(0.9, 1, 100), (0.7, 0, 900), (0.6, 0, 5), (0.4, 1, 12), (0.1, 0, 5)]
    score_rows = [
        make_score_log_row(1, score, label, amount=amount)
        for score, label, amount in rows
    ]
    thresholds_df = curves.min_cost_thresholds(
        create_df(spark, score_rows, SCORE_SCHEMA), alert_cost
    )
    assert table_to_rows(thresholds_df) == [(RANDOM_FOREST, *expected)]
