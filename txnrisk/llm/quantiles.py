"""Mergeable quantile sketches of non-negative values, stored as DataFrame rows.

A sketch counts values in bins of geometrically increasing width (Masson et al., "DDSketch", 2019).
Its size depends on the range of the values rather than their count. Sketches merge by summing bin
counts, so unlike sampling-based sketches they are deterministic across partitionings and retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Far enough below the bin of any positive double that its midpoint underflows to exactly 0.
_ZERO_BIN = -(10**6)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key, as rows of the keys, ``bin`` and ``weight``. Skips null values."""
    positive_bin = F.ceil(F.log(value_col) / math.log(_GROWTH))
    bins = F.when(F.col(value_col) > 0, positive_bin).otherwise(_ZERO_BIN).alias("bin")
    by_bin = df.filter(F.col(value_col).isNotNull()).groupBy(*keys, bins)
    return by_bin.agg(F.count("*").alias("weight"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same ``keys``, for example across sources or loads."""
    return sketches.groupBy(*keys, "bin").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` and each named quantile per key, accurate to ``RELATIVE_ERROR``."""
    key_window = Window.partitionBy(*keys)
    cumulative_df = sketches.select(
        *keys,
        (2 * F.pow(F.lit(_GROWTH), "bin") / (1 + _GROWTH)).alias("middle"),
        F.sum("weight").over(key_window.orderBy("bin")).alias("reached"),
        F.sum("weight").over(key_window).alias("n_values"),
    )
    quantile_exprs = (
        F.min(
            F.when(F.col("reached") >= prob * F.col("n_values"), F.col("middle"))
        ).alias(name)
        for name, prob in probabilities.items()
    )
    return cumulative_df.groupBy(*keys, "n_values").agg(*quantile_exprs)
