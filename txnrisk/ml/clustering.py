"""K-means clustering of known frauds to identify fraud patterns."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.cluster import cached, run_concurrently, materialize
from txnrisk.functions.features import all_present, is_fraud
from txnrisk.schema import PCA_COLUMNS
from txnrisk.settings import DEFAULT_TRAINING

log = logging.getLogger(__name__)


def cluster_frauds(
    payments_df: DataFrame,
    num_clusters: int = 4,
    starts: int = 3,
    seed: int = DEFAULT_TRAINING.seed,
    num_partitions: int = 4,
    max_iterations: int = 100,
) -> DataFrame:
    """Return the k-means cluster and its size for each distinct fraud with complete PCA features.

    The components are heavy-tailed, so a single initialisation can waste a centroid on a few
    outliers. The lowest-cost model of ``starts`` runs is therefore kept. Seeded initialisation
    depends on partitioning and row order, so both are derived only from ``txn_id`` and
    ``num_partitions``; allow about one partition per million frauds. Logs a warning if the best
    model has not converged after ``max_iterations``.
    """
    spark = payments_df.sparkSession
    fraud_df = (
        payments_df.filter(is_fraud() & all_present(PCA_COLUMNS))
        .select("txn_id", "amount", *PCA_COLUMNS)
        .dropDuplicates(["txn_id"])
        .repartition(num_partitions, "txn_id")
        .sortWithinPartitions("txn_id")
    )
    feature_vector = array_to_vector(F.array(*PCA_COLUMNS)).alias("features")
    with cached(fraud_df.select("txn_id", "amount", feature_vector)) as features_df:
        # Cap k, because k-means fails when it exceeds the number of distinct points.
        effective_k = (
            features_df.select(F.xxhash64("features"))
            .distinct()
            .limit(num_clusters)
            .count()
        )

        def fit_kmeans(run_index: int) -> KMeansModel:
            return KMeans(
                k=effective_k,
                seed=seed + run_index,
                maxIter=max_iterations,
                predictionCol="cluster_id",
            ).fit(features_df)

        if effective_k > 1:
            models = run_concurrently(spark, fit_kmeans, range(starts)).values()
            # Compare costs to nine significant digits; the rest depend on summation order.
            best_model = min(
                models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
            )
            if best_model.summary.numIter >= max_iterations:
                log.warning(
                    "k-means had not converged after %d iterations", max_iterations
                )
            clustered_df = best_model.transform(features_df)
        else:
            clustered_df = features_df.withColumn("cluster_id", F.lit(0))
        assignments_df = materialize(clustered_df.drop("features"))

    cluster_sizes_df = assignments_df.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return assignments_df.join(F.broadcast(cluster_sizes_df), "cluster_id").select(
        "txn_id", "amount", "cluster_id", "cluster_size"
    )
