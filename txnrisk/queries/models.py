"""Queries that train, compare and apply the fraud models."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.ml import clustering, experiments, explain, training
from txnrisk.ml.scoring import predicted_fraud
from txnrisk.ml.store import SavedModel, load_model
from txnrisk.operators import csv_checks, splits
from txnrisk.operators.features import add_features, usable_rows
from txnrisk.plans.models import build_models, score_new_payments, train_scoring_model
from txnrisk.plans.promotion import PROMOTION_SCORES, retrain
from txnrisk.plans.silver import build_silver, to_silver_rows
from txnrisk.schema import LOGISTIC_REGRESSION, PAYMENT_COLUMNS, RANDOM_FOREST
from txnrisk.settings import DEFAULT_TRAINING
from txnrisk.sources.lake import Lake
from txnrisk.sources.landing import LandedFiles
from txnrisk.sources.small import collect_small
from txnrisk.sources.tables import (
    read_csv_lines,
    read_deliveries,
    read_keyed_payments,
    read_reports,
)

log = logging.getLogger(__name__)

# Set the iteration limit well above what the optimiser needs to converge.
_CONVERGENCE_SETTINGS = replace(DEFAULT_TRAINING, max_iterations=500)


def _read_payments_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_features(read_keyed_payments(spark, data_dir))


def _read_payments_as_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_silver_rows(read_keyed_payments(spark, data_dir))


def saved_forest(lake: Lake, data_dir: str) -> SavedModel:
    """Train the random forest on the full payment history, save it to the lake and reload it."""
    return load_model(
        lake, train_scoring_model(lake, _read_payments_as_silver(lake.spark, data_dir))
    )


def model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and run the model stage on it.

    Returns the training rows, and the test rows with the random forest's published predictions.
    """
    lake = Lake.scratch(spark)
    silver_df = build_silver(lake, read_keyed_payments(spark, data_dir))
    columns = ("txn_id", "time_sec", "amount", "class_label")
    train_df = usable_rows(splits.random_split(silver_df)).filter(~splits.is_test())
    test_df = build_models(lake).select(
        *columns,
        F.lit(splits.TEST).alias("split"),
        "fraud_probability",
        "predicted_fraud",
    )
    return test_df.unionByName(
        train_df.select(*columns, "split"), allowMissingColumns=True
    )


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable payment with its split and, for test rows, the baseline prediction."""
    baseline = {"fraud_probability": training.logistic_regression()}
    scored_df = experiments.predict_holdout(
        _read_payments_as_silver(spark, data_dir), baseline
    )
    return scored_df.select(
        "txn_id", "class_label", "split", "fraud_probability", predicted_fraud()
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression to convergence on all usable rows and return its coefficients."""
    fit_regression = training.logistic_regression(_CONVERGENCE_SETTINGS)
    model = training.fit_on_all_rows(
        fit_regression, _read_payments_as_silver(spark, data_dir)
    )
    return explain.coefficients(spark, model)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout metrics for the logistic regression and random forest models."""
    return experiments.compare_models(_read_payments_as_silver(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by random forest importance."""
    data = training.prepare_holdout(_read_payments_as_silver(spark, data_dir))
    fit_forest = training.random_forest()
    forest = fit_forest(data.scaling, data.train)
    return explain.rank_importance(explain.feature_importance(spark, forest))


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live feed with the reloaded random forest and return the stored scores."""
    lake = Lake.scratch(spark)
    model = saved_forest(lake, data_dir)
    scored_df = score_new_payments(lake, read_deliveries(spark, data_dir), model)
    return scored_df.select(
        "txn_id", "received_at", "amount", "fraud_probability", "predicted_fraud"
    )


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each flagged payment in the live feed."""
    model = saved_forest(Lake.scratch(spark), data_dir)
    return explain.explain_predictions(read_deliveries(spark, data_dir), model)


def model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on reported labels; return champion/challenger scores and the promotion decision."""
    lake = Lake.scratch(spark)
    train_scoring_model(lake, _read_payments_as_silver(spark, data_dir))
    readers = read_keyed_payments, read_deliveries, read_reports
    input_dfs = (read(spark, data_dir) for read in readers)
    promoted = retrain(lake, *input_dfs)
    return lake.read(PROMOTION_SCORES).withColumn("promoted", F.lit(promoted))


def csv_model_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models directly on the landed files and return each row's split and scores."""
    validated_df = csv_checks.validate_lines(
        LandedFiles.from_lines(read_csv_lines(spark, data_dir))
    )
    trial = experiments.run_model_trial(
        csv_checks.parse_valid_payments(validated_df).select(*PAYMENT_COLUMNS)
    )
    for row in (*collect_small(trial.class_shares()), *collect_small(trial.metrics())):
        log.info("%s", row.asDict())
    return trial.predictions.select(
        *(*PAYMENT_COLUMNS, "split"),
        F.col(LOGISTIC_REGRESSION).alias("lr_probability"),
        F.col(RANDOM_FOREST).alias("rf_probability"),
    )


def next_day_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both models by training on the first day and scoring the later payments."""
    scored_df = experiments.backtest(_read_payments_with_features(spark, data_dir))
    return scored_df.select(
        "txn_id", "time_sec", "class_label", "lr_probability", "rf_probability"
    )


def imbalance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class weighting and oversampling against a baseline with no rebalancing."""
    return experiments.compare_imbalance_strategies(
        _read_payments_with_features(spark, data_dir)
    )


def logistic_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate three regularization strengths with stratified 3-fold cross-validation."""
    return experiments.cross_validate_penalty(
        _read_payments_with_features(spark, data_dir)
    )


def forest_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forests of depth 4 and 7 against the more expensive depth-10 model."""
    return experiments.search_forest_depth(_read_payments_as_silver(spark, data_dir))


def fraud_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group known fraudulent payments into four clusters by their PCA components."""
    return clustering.cluster_frauds(read_keyed_payments(spark, data_dir))
