"""Exact feature statistics: class separation, correlation and drift."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.cluster import coalesce_scan
from txnrisk.functions.features import is_fraud
from txnrisk.functions.matrices import to_double_array
from txnrisk.operators.two_samples import compare_distributions, compare_ranks
from txnrisk.schema import PCA_COLUMNS, MODEL_FEATURES
from txnrisk.sources.small import create_small_df

DRIFT_COLUMNS = (*PCA_COLUMNS, "amount")


def feature_separation(
    usable_df: DataFrame, columns: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute each feature's class means, label correlation and univariate ROC AUC."""
    return compare_ranks(usable_df, columns, in_second=is_fraud()).select(
        F.col("column_name").alias("feature"),
        F.col("second_mean").alias("fraud_mean"),
        F.col("first_mean").alias("legit_mean"),
        F.col("correlation").alias("label_correlation"),
        "auc_roc",
    )


def feature_drift(
    base_df: DataFrame, new_df: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compare two tables by per-column count, mean and Kolmogorov-Smirnov distance."""
    combined = base_df.select(*columns, F.lit(False).alias("is_new")).unionByName(
        new_df.select(*columns, F.lit(True).alias("is_new"))
    )
    return compare_distributions(combined, columns, in_second=F.col("is_new")).select(
        "column_name",
        F.col("first_count").alias("base_count"),
        F.col("second_count").alias("new_count"),
        F.col("first_mean").alias("base_mean"),
        F.col("second_mean").alias("new_mean"),
        "ks_distance",
    )


def feature_correlations(
    usable_df: DataFrame, columns: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute pairwise Pearson correlations in one scan; null if either feature is constant.

    Each partition uses matrix multiplication instead of hundreds of aggregates, and emits centred
    sums of products (co-moments) per pair. These are numerically stable for values far from zero
    and merge exactly: the within-partition sums plus a between-partition term from the means.
    """
    idx_a, idx_b = np.triu_indices(len(columns), k=1)
    pairs = [
        (pair_id, columns[a], columns[b])
        for pair_id, (a, b) in enumerate(zip(idx_a, idx_b))
    ]

    def compute_comoments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_count = 0
        shift = None
        sums = 0.0
        products = 0.0
        for batch in batches:
            matrix = batch[0].flatten().to_numpy().reshape(len(batch), -1)
            shift = np.median(matrix, axis=0) if shift is None else shift
            matrix = matrix - shift
            row_count += len(matrix)
            sums += matrix.sum(axis=0)
            products += matrix.T @ matrix
        if row_count:
            means = shift + sums / row_count
            comoments = products - np.outer(sums, sums) / row_count
            yield pa.record_batch(
                {
                    "pair": np.arange(len(idx_a)),
                    "rows": np.full(len(idx_a), row_count),
                    "mean_a": means[idx_a],
                    "mean_b": means[idx_b],
                    "aa": comoments[idx_a, idx_a],
                    "ab": comoments[idx_a, idx_b],
                    "bb": comoments[idx_b, idx_b],
                }
            )

    partition_stats = coalesce_scan(
        usable_df.select(to_double_array(columns))
    ).mapInArrow(
        compute_comoments,
        "pair bigint, rows bigint, mean_a double, mean_b double, aa double, ab double, bb double",
    )

    def mean_offset(side: str) -> Column:
        """Return the partition mean minus the global mean; exactly 0 if all means are equal."""
        pair_window = Window.partitionBy("pair")
        mean = F.col(f"mean_{side}")
        row_count = F.col("rows")
        global_mean = F.sum(row_count * mean).over(pair_window) / F.sum(row_count).over(
            pair_window
        )
        all_means_equal = F.min(mean).over(pair_window) == F.max(mean).over(pair_window)
        return F.when(all_means_equal, 0.0).otherwise(mean - global_mean)

    def merge_comoments(left: str, right: str) -> Column:
        return F.sum(F.col(left + right) + F.col("rows") * F.col(left) * F.col(right))

    denominator = F.sqrt(merge_comoments("a", "a")) * F.sqrt(merge_comoments("b", "b"))
    correlations = (
        partition_stats.withColumns({"a": mean_offset("a"), "b": mean_offset("b")})
        .groupBy("pair")
        .agg(F.try_divide(merge_comoments("a", "b"), denominator).alias("correlation"))
    )
    return (
        create_small_df(
            usable_df.sparkSession,
            pairs,
            "pair bigint, feature_a string, feature_b string",
        )
        .join(correlations, "pair", "left")
        .drop("pair")
    )
