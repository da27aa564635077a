"""Feature vector assembly and standardisation.

A scaling model is a regular pipeline of ``VectorAssembler`` and ``StandardScaler``, and is saved
as one. Here the vectors are assembled by a column expression instead, because the assembler's own
row-by-row conversion takes three times as long as reading the table.
"""

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.schema import MODEL_FEATURES
from txnrisk.sources.small import create_small_df

# Bits of precision kept in the scaler statistics, relative to each feature's standard deviation.
_SCALING_BITS = 30


class EmptyTrainingSetError(ValueError):
    """Raised when there are no labelled, complete payments to train on."""


def require_training_rows(train_df: DataFrame) -> None:
    """Raise a clear error for an empty training set, where MLlib would raise an obscure one."""
    if train_df.isEmpty():
        raise EmptyTrainingSetError(
            "no labelled payment without nulls is left to train on"
        )


def assemble_features(
    df: DataFrame, feature_cols: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Add the feature vector ``unscaled`` unless it already exists, filling nulls with 0."""
    if "unscaled" in df.columns:
        return df
    return df.withColumn("unscaled", array_to_vector(unscaled_array(df, feature_cols)))


def unscaled_array(
    df: DataFrame, feature_cols: Sequence[str] = MODEL_FEATURES
) -> Column:
    """Return the same values as ``assemble_features``, as an array column."""
    if "unscaled" in df.columns:
        return vector_to_array("unscaled")
    values_sql = ", ".join(f"coalesce(`{name}`, 0D)" for name in feature_cols)
    return F.expr(f"array({values_sql})")


def _build_scaler() -> StandardScaler:
    return StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)


def _compute_mean_std(
    df: DataFrame, feature_cols: Sequence[str]
) -> tuple[list[float], list[float]]:
    """Compute the mean and sample standard deviation of each feature column."""
    require_training_rows(df)
    scaler = _build_scaler().fit(assemble_features(df, feature_cols))
    return scaler.mean.toArray().tolist(), scaler.std.toArray().tolist()


def _synthesize_scaler_samples(mean: float, std: float) -> tuple[float, float, float]:
    """Return three values with the given mean and sample standard deviation, after rounding.

    If ``std`` is zero or not finite, return zeros, which scale any value to 0 and cannot overflow.
    """
    if not 0 < std < math.inf:
        return 0.0, 0.0, 0.0
    step = math.ldexp(1, math.frexp(std)[1] - _SCALING_BITS)
    mean, std = (round(value / step) * step for value in (mean, std))
    return mean - std, mean, mean + std


def fit_scaling(
    df: DataFrame, feature_cols: Sequence[str] = MODEL_FEATURES
) -> PipelineModel:
    """Fit a scaling model, rounding each mean and sample standard deviation to nine digits.

    The remaining digits depend on summation order. Without rounding, a value exactly on a tree's
    split threshold could take either branch, making scores differ between clusters.
    """
    samples = zip(
        *map(_synthesize_scaler_samples, *_compute_mean_std(df, feature_cols)),
        strict=True,
    )
    samples_df = create_small_df(
        df.sparkSession, [(row,) for row in samples], "point array<double>"
    )
    scaler = _build_scaler().fit(
        samples_df.coalesce(1).select(array_to_vector("point").alias("unscaled"))
    )
    return PipelineModel(
        [VectorAssembler(inputCols=list(feature_cols), outputCol="unscaled"), scaler]
    )


def feature_names(model: PipelineModel) -> list[str]:
    """Return the input columns of a scaling model or full pipeline, in vector order."""
    return model.stages[0].getInputCols()


def add_feature_vector(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the standardised vector ``features``."""
    return model.stages[1].transform(assemble_features(df, feature_names(model)))


def _z_score_sql(name: str, mean: float, std: float) -> str:
    """Build the SQL for a column's z-score, which is 0 if ``std`` is zero or not finite."""
    return f"(`{name}` - {mean!r}D) * {1 / std!r}D" if 0 < std < math.inf else "0D"


def standardize(
    df: DataFrame, feature_cols: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Replace the feature columns with the z-scores a model fitted on these rows would use."""
    try:
        means, stds = _compute_mean_std(df, feature_cols)
    except EmptyTrainingSetError:
        means = stds = [0.0] * len(feature_cols)
    z_scores = map(F.expr, map(_z_score_sql, feature_cols, means, stds))
    return df.withColumns(dict(zip(feature_cols, z_scores, strict=True)))
