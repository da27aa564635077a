"""Vectorised batch scoring of large tables with a fitted model.

MLlib converts each row to several vectors and traverses every tree before moving to the next row,
and a deep forest does not fit in the CPU cache. Here a whole batch traverses one tree at a time,
level by level. Votes are summed in the same order, so forest scores are bit-identical to MLlib's.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.cluster import new_scratch_path
from txnrisk.ml.scaling import feature_names, unscaled_array
from txnrisk.schema import FRAUD, LEGIT
from txnrisk.sources.files import HadoopFileSystem

# Maps a standardised feature matrix of shape (n_features, n_rows) to fraud probabilities.
Scorer = Callable[[np.ndarray], np.ndarray]


def predict_fraud_probability(df: DataFrame, model: PipelineModel) -> Column:
    """Return a fraud probability column from a random forest or logistic regression pipeline."""
    scaler, classifier = model.stages[1:]
    mean, std = (vector.toArray()[:, None] for vector in (scaler.mean, scaler.std))
    inv_std = np.divide(1, std, out=np.zeros_like(std), where=std != 0)
    if isinstance(classifier, RandomForestClassificationModel):
        scorer = _build_forest_scorer(df.sparkSession, classifier)
    else:
        scorer = _build_regression_scorer(classifier)

    @F.arrow_udf("double")
    def probability(batch: pa.Array) -> pa.Array:
        unscaled = batch.flatten().to_numpy().reshape(-1, len(mean)).T.copy()
        with np.errstate(over="ignore", invalid="ignore"):
            return pa.array(scorer((unscaled - mean) * inv_std))

    # Mark as nondeterministic so that filters on the score are not pushed down and rewritten in
    # terms of all features.
    return probability.asNondeterministic()(unscaled_array(df, feature_names(model)))


def _build_regression_scorer(regression: LogisticRegressionModel) -> Scorer:
    coefficients = regression.coefficients.toArray()[:, None]
    intercept = regression.intercept
    return lambda features: 1 - 1 / (
        1 + np.exp(sum(coefficients * features) + intercept)
    )


def _build_forest_scorer(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> Scorer:
    broadcast_trees = spark.sparkContext.broadcast(
        _build_tree_arrays(_extract_forest_nodes(spark, forest))
    )
    max_depth = forest.getMaxDepth()

    def score_batch(features: np.ndarray) -> np.ndarray:
        batch_size = features.shape[1]
        row_indices = np.arange(batch_size)
        vote_totals = np.zeros((batch_size, 2))
        for feature_indices, thresholds, children, votes in broadcast_trees.value:
            node_ids = np.zeros(batch_size, np.intp)
            offsets = feature_indices * batch_size
            # Indices are always in range; "wrap" just skips NumPy's bounds check (half the runtime).
            for _ in range(max_depth):
                values = features.take(
                    offsets.take(node_ids, mode="wrap") + row_indices, mode="wrap"
                )
                goes_left = values <= thresholds.take(node_ids, mode="wrap")
                node_ids = children.take(node_ids + node_ids + goes_left, mode="wrap")
            vote_totals += votes.take(node_ids, axis=0, mode="wrap")
        return vote_totals[:, FRAUD] / vote_totals.sum(axis=1)

    return score_batch


def _extract_forest_nodes(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> pa.Table:
    """Return the nodes sorted by tree and node id. A leaf's child pointers refer to itself.

    The forest is saved first because leaf class weights are only exposed in the persisted model.
    """
    is_leaf = F.col("leftChild") < 0
    weights = F.col("impurityStats")
    total_weight = weights[LEGIT] + weights[FRAUD]
    columns = {
        "tree": F.col("treeID"),
        "feature": F.when(is_leaf, 0).otherwise(F.col("split.featureIndex")),
        "threshold": F.when(is_leaf, 0.0).otherwise(
            F.col("split.leftCategoriesOrThreshold")[0]
        ),
        "left": F.when(is_leaf, F.col("id")).otherwise(F.col("leftChild")),
        "right": F.when(is_leaf, F.col("id")).otherwise(F.col("rightChild")),
        "legit": F.zeroifnull(F.try_divide(weights[LEGIT], total_weight)),
        "fraud": F.zeroifnull(F.try_divide(weights[FRAUD], total_weight)),
    }
    scratch_path = new_scratch_path(spark)
    with HadoopFileSystem(spark, scratch_path).own_folder(scratch_path) as temp_dir:
        forest.save(temp_dir)
        saved_nodes_df = spark.read.parquet(f"{temp_dir}/data").select(
            "treeID", "nodeData.*"
        )
        nodes = saved_nodes_df.withColumns(columns).select("id", *columns).toArrow()
    return nodes.sort_by([("tree", "ascending"), ("id", "ascending")])


def _build_tree_arrays(nodes: pa.Table) -> list[tuple[np.ndarray, ...]]:
    """Build node-indexed arrays per tree: feature, threshold, (right, left) child, class votes."""
    columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
    arrays = (
        columns["feature"].astype(np.intp),
        columns["threshold"],
        np.column_stack([columns["right"], columns["left"]]).astype(np.intp),
        np.column_stack([columns["legit"], columns["fraud"]]),
    )
    tree_boundaries = np.flatnonzero(columns["id"] == 0)[1:]
    return list(
        zip(*(np.split(array, tree_boundaries) for array in arrays), strict=True)
    )
