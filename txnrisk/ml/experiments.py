"""Experiments for selecting the model, class imbalance strategy and hyperparameters.

Each accepts any payments DataFrame with engineered features. Holdout scores are materialised to
shared storage, so a result is cheap to read regardless of how many metrics it contains.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.cluster import run_concurrently, materialize
from txnrisk.functions.features import SECONDS_PER_DAY
from txnrisk.ml import training
from txnrisk.ml.scaling import assemble_features, fit_scaling
from txnrisk.ml.scoring import add_probabilities, score_test_set
from txnrisk.operators.balancing import ClassCounts, add_class_weight, oversample
from txnrisk.operators.curves import exact_auc, scorecard
from txnrisk.operators.evaluation import add_fraud_metrics, add_weighted_metrics
from txnrisk.operators.features import add_features, usable_rows
from txnrisk.operators.row_keys import with_row_key
from txnrisk.operators.splits import (
    is_test,
    split_distribution,
    assign_stratified_folds,
)
from txnrisk.schema import LOGISTIC_REGRESSION, RANDOM_FOREST
from txnrisk.settings import DEFAULT_TRAINING, TrainingSettings
from txnrisk.sources.scratch import stored
from txnrisk.sources.small import create_small_df


def compute_model_metrics(scores_df: DataFrame, usable_row_count: int) -> DataFrame:
    """Compute evaluation metrics from holdout scores, one row per model."""
    return add_weighted_metrics(add_fraud_metrics(scorecard(scores_df))).select(
        "model_name",
        F.lit(usable_row_count).cast("long").alias("usable_rows"),
        *("tp", "fp", "tn", "fn", "auc_roc"),
        *("weighted_f1", "weighted_precision", "weighted_recall", "fraud_recall"),
    )


def predict_holdout(
    silver_df: DataFrame,
    classifiers: Mapping[str, training.Classifier],
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Return all usable rows with their train/test split and one score column per classifier.

    Models are fitted on the training set. Only test rows get a fraud probability.
    """
    holdout = training.prepare_holdout(silver_df, settings)
    models = holdout.fit(classifiers)
    return add_probabilities(holdout.test, models).unionByName(
        holdout.train, allowMissingColumns=True
    )


def compare_models(
    silver_df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Evaluate logistic regression and random forest on the same holdout set."""
    holdout = training.prepare_holdout(silver_df, settings)
    models = holdout.fit(training.build_classifiers(settings))
    return compute_model_metrics(score_test_set(holdout.test, models), holdout.size)


@dataclass(frozen=True)
class Trial:
    """Usable payments with their train/test split and a test score column named for each model."""

    predictions: DataFrame

    def class_shares(self) -> DataFrame:
        """Return the count and proportion of each class in the training and test sets."""
        return split_distribution(self.predictions)

    def metrics(self) -> DataFrame:
        """Compute evaluation metrics for both models on the same test set."""
        test_df = self.predictions.filter(is_test())
        model_names = [LOGISTIC_REGRESSION, RANDOM_FOREST]
        scores_df = test_df.unpivot("class_label", model_names, "model_name", "score")
        return compute_model_metrics(scores_df, self.predictions.count())


def run_model_trial(
    payments_df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> Trial:
    """Split a table with the 31 source columns and fit both models; needs no data lake or key."""
    weighted_df = add_class_weight(add_features(with_row_key(payments_df)))
    classifiers = training.build_classifiers(settings)
    return Trial(stored(predict_holdout(weighted_df, classifiers, settings)))


def compare_imbalance_strategies(
    features_df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Compare logistic regression fitted on unbalanced, class-weighted and oversampled data.

    All three models are evaluated on the same unmodified test set.
    """
    holdout = training.prepare_holdout(features_df, settings)
    counts = ClassCounts.of(holdout.train)
    unweighted_df = holdout.train.withColumn("class_weight", F.lit(1.0))
    train_by_strategy = {
        "none": unweighted_df,
        "weighted": add_class_weight(unweighted_df, counts),
        "oversampled": oversample(unweighted_df, counts),
    }

    def fit_strategy(strategy: str) -> PipelineModel:
        fit_regression = training.logistic_regression(settings)
        return fit_regression(holdout.scaling, train_by_strategy[strategy])

    scores_df = score_test_set(
        holdout.test, training.fit_each(fit_strategy, train_by_strategy, holdout.train)
    )

    strategy = F.col("model_name")
    oversampled_count = counts.legit + counts.fraud * counts.fraud_copies()
    train_count = F.when(strategy == "oversampled", oversampled_count).otherwise(
        counts.total
    )
    return scorecard(scores_df).select(
        strategy.alias("strategy"),
        F.lit(holdout.size).cast("long").alias("usable_rows"),
        train_count.cast("long").alias("train_rows"),
        *("tp", "fp", "tn", "fn"),
        F.try_divide("tp", F.col("tp") + F.col("fn")).alias("fraud_recall"),
        "auc_roc",
    )


def search_forest_depth(
    silver_df: DataFrame,
    depths: Sequence[int] = (4, 7, 10),
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Evaluate one forest per depth on the same split, ranking by highest AUC, then lowest depth."""
    forests = {
        depth: training.random_forest(replace(settings, max_depth=depth))
        for depth in depths
    }
    holdout = training.prepare_holdout(silver_df, settings)
    scores_df = score_test_set(holdout.test, holdout.fit(forests))
    rank = F.row_number().over(Window.orderBy(F.desc("auc_roc"), "model_name"))
    return scorecard(scores_df).select(
        F.col("model_name").alias("max_depth"),
        F.lit(holdout.size).cast("long").alias("usable_rows"),
        *("tp", "fp", "tn", "fn", "auc_roc"),
        (rank == 1).alias("is_best"),
    )


def cross_validate_penalty(
    features_df: DataFrame,
    l2_strengths: Sequence[float] = (0.001, 0.01, 0.1),
    num_folds: int = 3,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Compute logistic regression AUC for each L2 penalty and stratified fold.

    Ties in mean AUC go to the stronger penalty. The scaler and class weights are fitted without
    the held-out fold and reused across penalties.
    """
    spark = features_df.sparkSession
    fold_ids = range(1, num_folds + 1)
    trials = {
        f"{strength}/{fold}": (float(strength), fold)
        for strength in l2_strengths
        for fold in fold_ids
    }

    folds_df = assign_stratified_folds(usable_rows(features_df), num_folds, settings)
    assembled_df = materialize(
        assemble_features(folds_df).select("unscaled", "class_label", "fold")
    )
    row_count = assembled_df.count()
    train_by_fold = {
        fold: add_class_weight(assembled_df.filter(F.col("fold") != fold))
        for fold in fold_ids
    }
    scaling_by_fold = run_concurrently(
        spark, lambda fold: fit_scaling(train_by_fold[fold]), fold_ids
    )

    def fit_trial(trial: str) -> PipelineModel:
        strength, fold = trials[trial]
        fit_regression = training.logistic_regression(
            replace(settings, l2_strength=strength)
        )
        return fit_regression(scaling_by_fold[fold], train_by_fold[fold])

    models = training.fit_each(fit_trial, trials, train_by_fold[1])

    def score_fold(fold: int) -> DataFrame:
        fold_models = {
            trial: model for trial, model in models.items() if trials[trial][1] == fold
        }
        return score_test_set(assembled_df.filter(F.col("fold") == fold), fold_models)

    scores_df = reduce(
        DataFrame.unionByName, run_concurrently(spark, score_fold, fold_ids).values()
    )

    trials_df = create_small_df(
        spark,
        [
            (trial, strength, fold, row_count)
            for trial, (strength, fold) in trials.items()
        ],
        "model_name string, l2_strength double, fold int, usable_rows bigint",
    )
    rank = F.rank().over(Window.orderBy(F.desc("mean_auc"), F.desc("l2_strength")))
    return (
        trials_df.join(exact_auc(scores_df), "model_name", "left")
        .fillna(0, ["fraud_count", "legit_count"])
        .select(
            *("l2_strength", "fold", "usable_rows"),
            (F.col("fraud_count") + F.col("legit_count")).alias("test_rows"),
            F.col("fraud_count").alias("test_frauds"),
            "auc_roc",
            F.avg("auc_roc").over(Window.partitionBy("l2_strength")).alias("mean_auc"),
        )
        .withColumn("is_best", rank == 1)
    )


def backtest(
    features_df: DataFrame,
    cutoff_sec: float = SECONDS_PER_DAY,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Return the usable rows at or after the cutoff, with lr_probability and rf_probability.

    To avoid data leakage, class weights, the scaler and both models are fitted only on rows
    before the cutoff. Later rows are not read during training.
    """
    is_before_cutoff = F.col("time_sec") < cutoff_sec
    history_df = usable_rows(features_df.filter(is_before_cutoff))
    counts = ClassCounts.of(history_df)
    train_df = add_class_weight(history_df, counts)
    classifiers = training.build_classifiers(settings)
    models = training.fit_models(
        classifiers, fit_scaling(train_df), train_df, counts.total
    )
    return add_probabilities(
        usable_rows(features_df.filter(~is_before_cutoff)),
        {
            "lr_probability": models[LOGISTIC_REGRESSION],
            "rf_probability": models[RANDOM_FOREST],
        },
    )
