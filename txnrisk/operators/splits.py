"""Train/test splits and cross-validation folds for payments.

The random splits derive one random value per row from its ``row_key``. They accept any DataFrame:
if the column is missing, it is added by ``with_row_key`` and kept in the result.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.cluster import coalesce_scan
from txnrisk.functions.draws import uniform_draw
from txnrisk.functions.measures import percent, integer_divide
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.row_keys import with_row_key
from txnrisk.schema import ROW_KEY
from txnrisk.settings import DEFAULT_TRAINING, TrainingSettings

TRAIN = "train"
TEST = "test"


def is_test() -> Column:
    """Return whether the row belongs to the test set."""
    return F.col("split") == TEST


def _split_label(is_held_out: Column) -> Column:
    return F.when(is_held_out, TEST).otherwise(TRAIN)


def _hash_split_label(key: str, settings: TrainingSettings) -> Column:
    return _split_label(uniform_draw(F.col(key), settings.seed) < settings.test_share)


def random_split(
    payments: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Add ``split`` independently per row. No sort or shuffle is needed if ``row_key`` exists."""
    return with_row_key(payments).withColumn(
        "split", _hash_split_label(ROW_KEY, settings)
    )


def stable_split(
    payments: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Add ``split`` by hashing txn_id, so duplicates share a split that is stable as data grows."""
    return payments.withColumn("split", _hash_split_label("txn_id", settings))


def stratified_split(
    payments: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Add ``split`` so that each class has the exact test fraction, to the nearest row."""

    def assign_split(position: Column, class_size: Column) -> Column:
        return _split_label(position < F.floor(class_size * settings.test_share + 0.5))

    return _assign_stratified_groups(
        with_row_key(payments), settings.seed, "split", assign_split
    )


def assign_stratified_folds(
    payments: DataFrame, num_folds: int, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Add a 1-based ``fold`` so that fold sizes within each class differ by at most one row."""

    def assign_fold(position: Column, class_size: Column) -> Column:
        return (integer_divide(position * num_folds, class_size) + 1).cast("int")

    return _assign_stratified_groups(
        with_row_key(payments), settings.seed, "fold", assign_fold
    )


def _assign_stratified_groups(
    payments: DataFrame,
    seed: int,
    output_col: str,
    assign_group: Callable[[Column, Column], Column],
) -> DataFrame:
    """Split each class into contiguous groups by a random value, without a full sort.

    ``assign_group`` maps a 0-based position and a class size to a group. The random values are
    divided into narrow buckets, and a histogram gives the positions that each bucket covers.
    Most buckets fall within a single group, so their rows are labelled without a shuffle. Only
    rows in buckets that span a group boundary are shuffled and numbered. The bucket count and
    bucket size are both roughly the square root of the row count.
    """
    random_value = uniform_draw(F.col(ROW_KEY), seed)
    bucket_id = F.floor(F.col("_draw") * math.isqrt(payments.count())).alias("step")
    bucketed = payments.withColumn("_draw", random_value).withColumn(
        "_slice", F.struct("class_label", bucket_id)
    )

    class_window = Window.partitionBy("_slice.class_label")
    bucket_offsets = (
        coalesce_scan(bucketed.select("_slice"))
        .groupBy("_slice")
        .count()
        .select(
            "_slice",
            F.col("count").alias("_size"),
            (
                F.sum("count").over(class_window.orderBy("_slice.step"))
                - F.col("count")
            ).alias("_start"),
            F.sum("count").over(class_window).alias("_class_size"),
        )
    )
    with_offsets = join_lookup(bucketed, bucket_offsets, "_slice")

    def get_group(position_in_bucket: Column) -> Column:
        return assign_group(F.col("_start") + position_in_bucket, F.col("_class_size"))

    is_single_group = get_group(F.lit(0)) == get_group(F.col("_size") - 1)
    position_in_bucket = (
        F.row_number().over(Window.partitionBy("_slice").orderBy("_draw")) - 1
    )
    interior_rows = with_offsets.filter(is_single_group).select(
        *payments.columns, get_group(F.lit(0)).alias(output_col)
    )
    boundary_rows = with_offsets.filter(~is_single_group).select(
        *payments.columns, get_group(position_in_bucket).alias(output_col)
    )
    return interior_rows.unionByName(boundary_rows)


def split_distribution(split_payments: DataFrame) -> DataFrame:
    """Return the count and percentage of each class in each split, including zero counts."""
    per_class = split_payments.groupBy("class_label").agg(
        F.count("*").alias("class_total"),
        F.count_if(~is_test()).alias(TRAIN),
        F.count_if(is_test()).alias(TEST),
    )
    split_counts = per_class.unpivot(
        ["class_label", "class_total"], [TRAIN, TEST], "split", "row_count"
    )
    split_size = F.sum("row_count").over(Window.partitionBy("split"))
    return split_counts.select(
        "split",
        "class_label",
        "class_total",
        "row_count",
        percent(F.col("row_count"), split_size).alias("pct"),
    )
