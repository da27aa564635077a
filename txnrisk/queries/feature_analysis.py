"""Feature analysis queries: class separation, pairwise correlation and drift."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import feature_stats
from txnrisk.operators.features import add_features, usable_rows
from txnrisk.queries.definitions import (
    COMPONENT_LIST,
    FRAUD_COUNT_EXPR,
    LEGIT_COUNT_EXPR,
    USABLE_CTE,
)
from txnrisk.schema import MODEL_FEATURES
from txnrisk.sources.tables import read_deliveries, read_payments

_FEATURE_ARRAY_EXPR = f"[{', '.join(MODEL_FEATURES)}]::DOUBLE[]"


def _read_usable_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_rows(add_features(read_payments(spark, data_dir)))


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's univariate class separation, for comparison with its importance."""
    return feature_stats.feature_separation(_read_usable_payments(spark, data_dir))


FEATURE_SEPARATION_SQL = f"""
WITH {USABLE_CTE},
cells AS (
    SELECT class_label, unnest({list(MODEL_FEATURES)}) AS feature, unnest({_FEATURE_ARRAY_EXPR}) AS x
    FROM usable),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY x)
        + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS mid_rank
    FROM cells)
SELECT feature, avg(x) FILTER (class_label = 1) AS fraud_mean,
    avg(x) FILTER (class_label = 0) AS legit_mean,
    CASE WHEN min(x) < max(x) AND min(class_label) < max(class_label)
        THEN corr(x, class_label) END AS label_correlation,
    (avg(mid_rank) FILTER (class_label = 1) - ({FRAUD_COUNT_EXPR} + 1) / 2) / nullif({LEGIT_COUNT_EXPR}, 0) AS auc_roc
FROM unnest({list(MODEL_FEATURES)}) AS features(feature) LEFT JOIN ranked USING (feature)
GROUP BY feature"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features."""
    return feature_stats.feature_correlations(_read_usable_payments(spark, data_dir))


_FEATURE_PAIRS = list(combinations(MODEL_FEATURES, 2))
_CORRELATION_EXPRS = ", ".join(
    f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    for a, b in _FEATURE_PAIRS
)
FEATURE_CORRELATIONS_SQL = f"""
WITH {USABLE_CTE}, matrix AS (SELECT [{_CORRELATION_EXPRS}] AS correlations FROM usable)
SELECT unnest({[a for a, _ in _FEATURE_PAIRS]}) AS feature_a, unnest({[b for _, b in _FEATURE_PAIRS]}) AS feature_b,
    unnest(correlations) AS correlation
FROM matrix"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between the training history and the live feed."""
    history_df = read_payments(spark, data_dir)
    feed_df = read_deliveries(spark, data_dir)
    return feature_stats.feature_drift(history_df, feed_df)


FEATURE_DRIFT_SQL = f"""
WITH sides AS (
    SELECT false AS is_new, [{COMPONENT_LIST}, amount] AS xs FROM card_transactions
    UNION ALL SELECT true, [{COMPONENT_LIST}, amount] FROM new_transactions),
cells AS (
    SELECT is_new, unnest({list(feature_stats.DRIFT_COLUMNS)}) AS column_name, unnest(xs) AS x
    FROM sides),
shares AS (
    SELECT *,
        count(*) FILTER (is_new) OVER up_to / nullif(count(*) FILTER (is_new) OVER whole, 0)
        - count(*) FILTER (NOT is_new) OVER up_to
            / nullif(count(*) FILTER (NOT is_new) OVER whole, 0) AS gap
    FROM cells WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY x))
SELECT column_name, count(*) FILTER (NOT is_new) AS base_count,
    count(*) FILTER (is_new) AS new_count, avg(x) FILTER (NOT is_new) AS base_mean,
    avg(x) FILTER (is_new) AS new_mean, max(abs(gap)) AS ks_distance
FROM unnest({list(feature_stats.DRIFT_COLUMNS)}) AS names(column_name)
    LEFT JOIN shares USING (column_name)
GROUP BY column_name"""
