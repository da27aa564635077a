"""Model explainability: global feature importance and per-payment feature contributions."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.cluster import materialize, get_task_count
from txnrisk.functions.features import feature_family
from txnrisk.ml.scaling import feature_names
from txnrisk.ml.scoring import classify, score_payments
from txnrisk.ml.store import SavedModel
from txnrisk.operators.features import add_features
from txnrisk.operators.joins import join_lookup
from txnrisk.schema import FRAUD, LEGIT
from txnrisk.sources.small import create_small_df

TOP_N_FEATURES = 15


def feature_importance(spark: SparkSession, forest: PipelineModel) -> DataFrame:
    """Return each feature's share of the forest's total impurity decrease."""
    importances = forest.stages[-1].featureImportances.toArray().tolist()
    rows = zip(feature_names(forest), importances, strict=True)
    return create_small_df(spark, rows, "feature string, importance double")


def rank_importance(importance_df: DataFrame) -> DataFrame:
    """Rank features for the importance chart, adding their family and a top-N flag."""
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "feature"))
    return importance_df.select(
        "feature",
        feature_family(F.col("feature")).alias("family"),
        "importance",
        rank.alias("importance_rank"),
        (rank <= TOP_N_FEATURES).alias(f"in_top_{TOP_N_FEATURES}"),
    )


def coefficients(spark: SparkSession, regression: PipelineModel) -> DataFrame:
    """Return the change in fraud log odds per standard deviation of each feature, plus intercept."""
    lr_model = regression.stages[-1]
    terms = [*feature_names(regression), "intercept"]
    values = [*lr_model.coefficients.toArray().tolist(), lr_model.intercept]
    return create_small_df(
        spark, zip(terms, values, strict=True), "term string, coefficient double"
    )


def _compute_leaf_contributions(spark: SparkSession, model: SavedModel) -> DataFrame:
    """Compute each feature's contribution to the fraud probability at every leaf of the forest.

    Nodes are numbered in preorder, so a leaf is in a split's right subtree if and only if its id
    is at least that of the right child.
    """
    forest = model.pipeline.stages[-1]
    weights = F.col("nodeData.impurityStats")
    node_struct = F.struct(
        "nodeData.id",
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        (weights[FRAUD] / (weights[FRAUD] + weights[LEGIT])).alias("share"),
    )
    stage_dir = f"{len(model.pipeline.stages) - 1}_{forest.uid}"
    trees_df = (
        spark.read.parquet(f"{model.path}/stages/{stage_dir}/data")
        .repartition(get_task_count(spark), "treeID")
        .groupBy(F.col("treeID").alias("tree"))
        .agg(F.sort_array(F.collect_list(node_struct)).alias("nodes"))
    )
    nodes = F.col("nodes")

    def trace_decision_path(leaf: Column) -> Column:
        def extend_path(path: Column, _: Column) -> Column:
            node = nodes[F.element_at(path, -1)]
            child = F.when(leaf["id"] >= node["right"], node["right"]).otherwise(
                node["left"]
            )
            return F.when(node["left"] < 0, path).otherwise(F.array_append(path, child))

        def compute_split_contribution(parent_id: Column, child_id: Column) -> Column:
            delta = (
                nodes[child_id]["share"] - nodes[parent_id]["share"]
            ) / forest.getNumTrees
            return F.struct(
                nodes[parent_id]["feature"].alias("place"), delta.alias("change")
            )

        def compute_path_contributions(path: Column) -> Column:
            num_splits = F.size(path) - 1
            return F.zip_with(
                F.slice(path, 1, num_splits),
                F.slice(path, 2, num_splits),
                compute_split_contribution,
            )

        levels = F.array_repeat(F.lit(0), forest.getMaxDepth())
        return F.aggregate(
            levels, F.array(F.lit(0)), extend_path, compute_path_contributions
        )

    def sum_contributions(feature_index: Column) -> Column:
        feature_steps = F.filter("steps", lambda step: step["place"] == feature_index)
        return F.aggregate(
            feature_steps, F.lit(0.0), lambda acc, step: acc + step["change"]
        )

    paths = F.transform(
        F.filter(nodes, lambda node: node["left"] < 0), trace_decision_path
    )
    feature_indices = F.sequence(F.lit(0), F.lit(forest.numFeatures - 1))
    return trees_df.select("tree", F.posexplode(paths).alias("leaf", "steps")).select(
        F.struct("tree", "leaf").alias("tree_leaf"),
        F.transform(feature_indices, sum_contributions).alias("credits"),
    )


def _get_flagged_payments(deliveries_df: DataFrame, model: SavedModel) -> DataFrame:
    """Return payments whose latest record is flagged, with feature values and leaf indices.

    Records are scored during the scan, so only flagged ones are shuffled with all their columns.
    """
    join_keys = ["txn_id", "received_at"]
    latest_df = deliveries_df.groupBy("txn_id").agg(
        F.max("received_at").alias("received_at")
    )
    alerts_df = score_payments(deliveries_df, model.pipeline, model.rules).filter(
        "predicted_fraud = 1"
    )
    latest_alerts_df = add_features(
        alerts_df.distinct().join(latest_df, join_keys, "left_semi"), model.rules
    )
    return classify(latest_alerts_df, model.pipeline, leafCol="leaves").select(
        *(*join_keys, "amount", "fraud_probability"),
        F.array(*feature_names(model.pipeline)).alias("values"),
        vector_to_array("leaves").cast("array<int>").alias("leaves"),
    )


def explain_predictions(
    deliveries_df: DataFrame, model: SavedModel, num_reasons: int = 3
) -> DataFrame:
    """Return the features that raised the forest's score most for each flagged payment.

    Each payment is scored on its latest record. Every split on its decision path changes the
    fraud rate among the training rows on that path, and the change is attributed to the split
    feature. Contributions over all features sum to the payment's probability minus the forest's
    base value, which is close to 0.5 with balanced class weights.
    """
    feature_cols = feature_names(model.pipeline)
    flagged_df = materialize(_get_flagged_payments(deliveries_df, model))
    leaves_df = flagged_df.select(
        "txn_id", F.posexplode("leaves").alias("tree", "leaf")
    ).select("txn_id", F.struct("tree", "leaf").alias("tree_leaf"))
    contributions_df = join_lookup(
        leaves_df,
        _compute_leaf_contributions(deliveries_df.sparkSession, model),
        "tree_leaf",
    )
    negated_totals = (
        F.struct(
            (-F.sum(F.col("credits")[index])).alias("loss"), F.lit(index).alias("place")
        )
        for index in range(len(feature_cols))
    )
    ranked_df = contributions_df.groupBy("txn_id").agg(
        F.sort_array(F.array(*negated_totals)).alias("ranked")
    )
    top_features_df = ranked_df.select(
        "txn_id", F.posexplode(F.slice("ranked", 1, num_reasons))
    ).select(
        *("txn_id", (F.col("pos") + 1).alias("reason_rank")),
        *("col.place", (-F.col("col.loss")).alias("contribution")),
    )
    return flagged_df.join(top_features_df, "txn_id").select(
        *("txn_id", "received_at", "amount", "fraud_probability", "reason_rank"),
        F.get(F.lit(feature_cols), "place").alias("feature"),
        F.get("values", "place").alias("feature_value"),
        "contribution",
    )
