"""Class imbalance handling: class weighting, oversampling and downsampling."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.cluster import get_task_count
from txnrisk.functions.draws import uniform_draw
from txnrisk.functions.features import is_fraud, is_labelled, is_legit
from txnrisk.operators.row_keys import with_row_key
from txnrisk.schema import FRAUD, LEGIT, ROW_KEY
from txnrisk.sources.small import create_small_df

log = logging.getLogger(__name__)

# Target number of legitimate payments per fraud after oversampling.
LEGIT_PER_FRAUD = 10

# Maximum number of copies of a row that a task generates in a single explode.
_COPIES_PER_CHUNK = 64


@dataclass(frozen=True)
class ClassCounts:
    """Total and per-class row counts. Rows with other labels count only towards the total."""

    total: int
    fraud: int
    legit: int

    @classmethod
    def of(cls, payments_df: DataFrame) -> "ClassCounts":
        """Compute all counts in one pass over the label column."""
        counts_df = payments_df.agg(
            F.count("*"), F.count_if(is_fraud()), F.count_if(is_legit())
        )
        return cls(*counts_df.first())

    @property
    def fraud_weight(self) -> float | None:
        """The balanced fraud class weight, ``total / (2 * fraud)``; None if there are no frauds."""
        return self._weight(self.fraud)

    @property
    def legit_weight(self) -> float | None:
        """The balanced class weight for legitimate payments; None if there are none."""
        return self._weight(self.legit)

    def fraud_copies(self, legit_per_fraud: int = LEGIT_PER_FRAUD) -> int:
        """Return how many times each fraud appears after oversampling (at least once)."""
        return max(1, self.legit // (legit_per_fraud * self.fraud)) if self.fraud else 1

    def _weight(self, class_count: int) -> float | None:
        return self.total / (2 * class_count) if class_count else None


def class_weights(payments_df: DataFrame) -> DataFrame:
    """Return one row per class with its count and balanced class weight."""
    counts = ClassCounts.of(payments_df)
    return create_small_df(
        payments_df.sparkSession,
        [
            (LEGIT, counts.legit, counts.total, counts.legit_weight),
            (FRAUD, counts.fraud, counts.total, counts.fraud_weight),
        ],
        "class_label int, class_count bigint, total_count bigint, class_weight double",
    )


def add_class_weight(
    payments_df: DataFrame, counts: ClassCounts | None = None
) -> DataFrame:
    """Add or overwrite class_weight. Unlabelled payments get the legitimate class weight."""
    counts = counts or ClassCounts.of(payments_df)
    weight = F.when(is_fraud(), F.lit(counts.fraud_weight)).otherwise(
        F.lit(counts.legit_weight)
    )
    return payments_df.withColumn("class_weight", weight.cast("double"))


def downsample_weighted(weighted_df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Downsample labelled rows to about ``max_rows``, preserving each class's total weight.

    Each class gets half of the limit plus any quota the other leaves unused, so frauds are
    downsampled last. A table already within the limit is not sampled.
    """
    labelled_df = with_row_key(weighted_df.filter(is_labelled()))
    counts = ClassCounts.of(labelled_df)

    def get_sample_fraction(class_count: int, other_count: int) -> float:
        return min(1.0, max(max_rows / 2, max_rows - other_count) / max(class_count, 1))

    fraction = F.when(
        is_fraud(), get_sample_fraction(counts.fraud, counts.legit)
    ).otherwise(get_sample_fraction(counts.legit, counts.fraud))
    # Rehash the key so the sample is independent of the train/test split, which uses the same seed.
    sampled_df = labelled_df.filter(uniform_draw(F.xxhash64(ROW_KEY), seed) < fraction)
    return sampled_df.withColumn("class_weight", F.col("class_weight") / fraction)


def oversample(
    payments_df: DataFrame,
    counts: ClassCounts | None = None,
    legit_per_fraud: int = LEGIT_PER_FRAUD,
) -> DataFrame:
    """Return the labelled payments with each fraud replicated, numbering the copies in copy_no.

    Small numbers of copies are generated during the scan. When each fraud needs many, the copies
    are split into chunks and repartitioned to avoid skew in the tasks that read the frauds.
    """
    counts = counts or ClassCounts.of(payments_df)
    num_copies = counts.fraud_copies(legit_per_fraud)
    log.info(
        "each fraud appears %d times, giving %d fraudulent and %d legitimate rows",
        num_copies,
        num_copies * counts.fraud,
        counts.legit,
    )
    if num_copies <= _COPIES_PER_CHUNK:
        last_copy_no = F.when(is_fraud(), num_copies).otherwise(1)
        return payments_df.filter(is_labelled()).withColumn(
            "copy_no", _explode_range(F.lit(1), last_copy_no)
        )

    chunk_start = F.col("copy_no")
    fraud_df = (
        payments_df.filter(is_fraud())
        .withColumn(
            "copy_no",
            _explode_range(F.lit(1), F.lit(num_copies), step=_COPIES_PER_CHUNK),
        )
        .repartition(get_task_count(payments_df.sparkSession))
        .withColumn(
            "copy_no",
            _explode_range(
                chunk_start,
                F.least(chunk_start + _COPIES_PER_CHUNK - 1, F.lit(num_copies)),
            ),
        )
    )
    return (
        payments_df.filter(is_legit())
        .withColumn("copy_no", F.lit(1))
        .unionByName(fraud_df)
    )


def oversampled_counts(
    payments_df: DataFrame, legit_per_fraud: int = LEGIT_PER_FRAUD
) -> DataFrame:
    """Return the row counts that ``oversample`` would produce for each non-empty class."""
    counts = ClassCounts.of(payments_df)
    fraud_copies = counts.fraud_copies(legit_per_fraud)
    classes = [(LEGIT, counts.legit, 1), (FRAUD, counts.fraud, fraud_copies)]
    return create_small_df(
        payments_df.sparkSession,
        [
            (label, count, copies, count * copies)
            for label, count, copies in classes
            if count
        ],
        "class_label int, source_rows bigint, copies bigint, balanced_rows bigint",
    )


def _explode_range(start: Column, stop: Column, step: int = 1) -> Column:
    return F.explode(F.sequence(start, stop, F.lit(step)))
