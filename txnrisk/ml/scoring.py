"""Batch and streaming scoring of payments with fitted models."""

from collections.abc import Hashable, Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.cluster import materialize
from txnrisk.functions.features import is_flagged, is_scorable
from txnrisk.ml.batch_scoring import predict_fraud_probability
from txnrisk.ml.scaling import add_feature_vector
from txnrisk.operators.features import add_features
from txnrisk.schema import FRAUD
from txnrisk.settings import DEFAULT_RULES, FeatureRules


def classify(df: DataFrame, model: PipelineModel, **output_cols: str) -> DataFrame:
    """Add the classifier's output columns, and any optional ones such as ``leafCol="leaves"``.

    A single-element ``explode`` on the feature vector blocks predicate pushdown. Otherwise a
    filter on the score would be rewritten in terms of all features, and the optimiser would run
    out of memory inferring a constraint for every subset of the aliased columns.
    """
    classifier = model.stages[-1]
    param_map = {
        classifier.getParam(param): column for param, column in output_cols.items()
    }
    features_df = add_feature_vector(df, model).withColumn(
        "features", F.explode(F.array("features"))
    )
    return classifier.transform(features_df, param_map)


def fraud_probability() -> Column:
    """Extract the fraud probability from a classifier's probability vector."""
    return vector_to_array("probability")[FRAUD]


def predicted_fraud() -> Column:
    """Threshold fraud_probability to a 0/1 prediction, preserving nulls."""
    return is_flagged("fraud_probability").cast("int").alias("predicted_fraud")


def add_probabilities(
    usable_df: DataFrame, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Add one fraud probability column per model, named after its key in ``models``."""
    scores = (
        predict_fraud_probability(usable_df, model).alias(column)
        for column, model in models.items()
    )
    return usable_df.select("*", *scores)


def score_test_set(
    test_df: DataFrame, models: Mapping[Hashable, PipelineModel]
) -> DataFrame:
    """Return model_name, class_label and score rows, materialised to avoid rescoring per metric."""
    score_cols = {name: f"_score_{index}" for index, name in enumerate(models)}
    scored_df = add_probabilities(
        test_df, {score_cols[name]: model for name, model in models.items()}
    )
    score_structs = [
        F.struct(F.lit(name).alias("model_name"), F.col(column).alias("score"))
        for name, column in score_cols.items()
    ]
    return materialize(
        scored_df.select("class_label", F.inline(F.array(*score_structs)))
    )


def score_payments(
    payments_df: DataFrame, model: PipelineModel, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Add fraud_probability and predicted_fraud to raw payments; null where features are missing.

    Incomplete rows are scored with the rest and their result is then set to null, which retains
    them without a second scan or a join.
    """
    probability = F.when(is_scorable(), fraud_probability()).alias("fraud_probability")
    scored_df = classify(add_features(payments_df, rules), model).select(
        *payments_df.columns, probability
    )
    return scored_df.select("*", predicted_fraud())
