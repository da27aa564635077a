"""Bottom-k fingerprints: the ``k`` smallest hashes of a text's word shingles.

The hashes form a uniform sample of the shingles that is consistent across texts, so overlap can be
estimated from the fingerprints alone. Results are exact below ``k`` shingles; beyond that, the
standard error is about ``1 / sqrt(k)`` or less.

A fingerprint is an ascending ``array<long>``. Only computing one needs a Python UDF; merging and
comparing use built-in expressions. Pass the same ``k`` to all of these functions.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.arrays import (
    list_column,
    counts_to_offsets,
    concat_ranges,
    iter_row_slices,
)
from txnrisk.llm.frames import temp_column_name
from txnrisk.llm.text import shingle_sets

SKETCH_SIZE = 128

_HASH_RANGE = 2.0**63


def fingerprint(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> Column:
    """Compute the bottom-k fingerprint of a text, ignoring ASCII case.

    Identical texts have identical fingerprints. A text with fewer than ``shingle_words`` words is
    a single shingle. A text that is null or has no words gets an empty fingerprint.
    """

    def compute_bottom_k(texts: pa.Array) -> pa.Array:
        offsets, hashes = shingle_sets(texts, shingle_words)
        sizes = np.minimum(np.diff(offsets), k)
        return list_column(
            counts_to_offsets(sizes), hashes[concat_ranges(offsets[:-1], sizes)]
        )

    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_bottom_k(texts[rows]) for rows in iter_row_slices(texts)]
        )

    return F.arrow_udf(sketch, "array<long>")(text)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two fingerprints into the fingerprint of the union of their shingle sets.

    The result equals the full text's fingerprint if the two parts of the text overlap by
    ``shingle_words - 1`` words.
    """
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_fingerprints_by_key(
    df: DataFrame,
    keys: Sequence[str],
    column: str = "fingerprint",
    k: int = SKETCH_SIZE,
) -> DataFrame:
    """Merge fingerprints by key, such as per book or source. Null keys form their own group.

    Spark limits each task's hashes to the smallest ``k`` per key before shuffling by key.
    """
    rank_col = temp_column_name()
    hashes = df.select(*keys, F.explode_outer(column).alias(column)).distinct()
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(column))
    bottom_k = hashes.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= k
    )
    return bottom_k.groupBy(*keys).agg(
        F.sort_array(F.collect_list(column)).alias(column)
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets, returning 1 if both are empty."""
    sample = merge(left, right, k)
    intersection = F.array_intersect(F.array_intersect(left, right), sample)
    return F.coalesce(
        F.try_divide(F.size(intersection), F.size(sample)), F.when(left == right, 1.0)
    )


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of the shingles in ``query`` that also occur in ``reference``.

    Returns null if ``query`` has no hash in the range covered by the ``reference`` fingerprint.
    """
    threshold = F.try_element_at(reference, F.lit(k))
    sample = F.filter(query, lambda value: threshold.isNull() | (value <= threshold))
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(sample))


def estimate_distinct_shingles(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles with the k-minimum-values (KMV) estimator."""
    estimate = F.try_divide(
        F.lit((k - 1) * _HASH_RANGE), F.try_element_at(sketch, F.lit(k))
    )
    return F.coalesce(estimate, F.size(sketch).cast("double"))


def to_hex(sketch: Column) -> Column:
    """Encode a fingerprint as a string of 16 hexadecimal digits per hash."""
    digits = F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(digits, ""))
