"""Evaluate fraud scores across all thresholds.

Scores are rows of model_name, class_label and score. Nothing is sampled and curves are not
downsampled. All results are exact except for ``estimated_auc``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.cluster import materialize
from txnrisk.functions.features import is_flagged, is_fraud, is_legit
from txnrisk.functions.measures import sum_where
from txnrisk.operators.evaluation import filter_labelled_scores
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.ordering import running_totals

RECALL_TARGETS_PCT = (80, 90, 95, 99)

# Cost of an analyst reviewing one alert, in the same currency as the payment amounts.
ALERT_COST = 5.0

# Resolution and bounds of the log-odds histogram used to estimate AUC.
_BINS_PER_LOG_ODDS = 32
_MAX_LOG_ODDS = 64


def cumulative_counts_by_threshold(
    df: DataFrame,
    group_col: str,
    value_col: str,
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count fraud and legit rows per group and value, with running totals by descending value."""
    aggs = {
        "frauds": F.count_if(is_fraud()),
        "legits": F.count_if(is_legit()),
        **(extra_aggs or {}),
    }
    return running_totals(df, value_col, aggs, group_by=[group_col], descending=True)


def area_under_roc() -> Column:
    """Build the ROC AUC aggregate over cumulative counts by threshold.

    AUC is the probability that a fraud outranks a legitimate row. Each legitimate row forms one
    concordant pair with every fraud that has a higher value, and ties count as half.
    """
    concordant_pairs = F.col("legits") * (F.col("running_frauds") - F.col("frauds") / 2)
    return F.try_divide(F.sum(concordant_pairs), _pair_count()).alias("auc_roc")


def _pair_count() -> Column:
    return F.sum("frauds").cast("double") * F.sum("legits")


def _class_sizes() -> list[Column]:
    return [F.sum("frauds").alias("fraud_count"), F.sum("legits").alias("legit_count")]


def _precision() -> Column:
    return F.col("running_frauds") / (F.col("running_frauds") + F.col("running_legits"))


def _cumulative_counts_by_score(
    scores: DataFrame, extra_aggs: Mapping[str, Column] | None = None
) -> DataFrame:
    return cumulative_counts_by_threshold(
        filter_labelled_scores(scores), "model_name", "score", extra_aggs
    )


def exact_auc(scores: DataFrame) -> DataFrame:
    """Compute each model's exact ROC AUC, which is null if only one class is present."""
    return (
        _cumulative_counts_by_score(scores)
        .groupBy("model_name")
        .agg(*_class_sizes(), area_under_roc())
    )


def scorecard(scores: DataFrame) -> DataFrame:
    """Compute each model's tp, fp, tn and fn at the alert threshold, and its exact ROC AUC."""
    return (
        _cumulative_counts_by_score(scores)
        .groupBy("model_name")
        .agg(
            sum_where(is_flagged(), "frauds").alias("tp"),
            sum_where(is_flagged(), "legits").alias("fp"),
            sum_where(~is_flagged(), "legits").alias("tn"),
            sum_where(~is_flagged(), "frauds").alias("fn"),
            area_under_roc(),
        )
    )


def roc_pr_curve(scores: DataFrame) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, with one point per distinct score."""
    return _cumulative_counts_by_score(scores).select(
        "model_name",
        F.col("score").alias("threshold"),
        F.col("running_frauds").alias("tp"),
        F.col("running_legits").alias("fp"),
        F.try_divide("running_frauds", "total_frauds").alias("fraud_recall"),
        F.try_divide("running_legits", "total_legits").alias("false_alarm_rate"),
        _precision().alias("fraud_precision"),
    )


def average_precision(scores: DataFrame) -> DataFrame:
    """Compute each model's average precision, with the fraud base rate as a random baseline."""
    fraud_count = F.sum("frauds")
    return (
        _cumulative_counts_by_score(scores)
        .groupBy("model_name")
        .agg(
            fraud_count.alias("fraud_count"),
            (fraud_count / (fraud_count + F.sum("legits"))).alias("base_rate"),
            F.try_divide(F.sum(F.col("frauds") * _precision()), fraud_count).alias(
                "average_precision"
            ),
        )
    )


def recall_thresholds(
    scores: DataFrame, targets_pct: Sequence[int] = RECALL_TARGETS_PCT
) -> DataFrame:
    """Find the highest threshold at which each model meets each recall target.

    This is the single point on the curve where the cumulative fraud count first reaches the target.
    """
    tp = F.col("running_frauds")
    total_frauds = F.col("total_frauds")
    scaled_target = F.col("target_pct") * total_frauds
    return (
        _cumulative_counts_by_score(scores)
        .filter(F.col("frauds") > 0)
        .withColumn("target_pct", F.explode(F.lit(list(targets_pct))))
        .filter(
            (100 * tp >= scaled_target) & (100 * (tp - F.col("frauds")) < scaled_target)
        )
        .select(
            "model_name",
            "target_pct",
            F.col("score").alias("threshold"),
            tp.alias("tp"),
            F.col("running_legits").alias("fp"),
            (total_frauds - tp).alias("fn"),
            (tp / total_frauds).alias("fraud_recall"),
            _precision().alias("fraud_precision"),
        )
    )


def min_cost_thresholds(scores: DataFrame, alert_cost: float = ALERT_COST) -> DataFrame:
    """Find each model's minimum-cost threshold, choosing the highest on ties.

    A missed fraud costs its amount, unless that is null or a refund, and each alert costs
    ``alert_cost`` to review. ``saving`` is relative to a baseline of raising no alerts. If no
    threshold beats that baseline, it is returned with a null threshold. Amounts are summed as
    integer cents, so the result does not depend on summation order.
    """
    fraud_cents = F.when(
        is_fraud() & (F.col("amount") > 0), F.floor(F.col("amount") * 100 + 0.5)
    )
    alert_count = F.col("running_frauds") + F.col("running_legits")
    saved_cents = F.col("running_cents") - alert_count * round(alert_cost * 100)
    candidate = F.when(
        saved_cents > 0, F.struct(saved_cents, "score", alert_count, "running_frauds")
    )
    best = F.max(
        candidate.cast("struct<saved:long, threshold:double, alerts:long, caught:long>")
    )
    best_saved_cents = F.zeroifnull("best.saved")
    tp = F.zeroifnull("best.caught")
    return (
        _cumulative_counts_by_score(scores, {"cents": F.sum(fraud_cents.otherwise(0))})
        .groupBy("model_name")
        .agg(
            best.alias("best"),
            F.sum("frauds").alias("frauds"),
            F.sum("cents").alias("cents"),
        )
        .select(
            *(
                "model_name",
                "best.threshold",
                F.zeroifnull("best.alerts").alias("alerts"),
            ),
            tp.alias("caught_frauds"),
            (F.col("frauds") - tp).alias("missed_frauds"),
            ((F.col("cents") - best_saved_cents) / 100).alias("total_cost"),
            (best_saved_cents / 100).alias("saving"),
        )
    )


def estimated_auc(scores: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Estimate each model's ROC AUC within ``tolerance`` from a histogram, usually in one scan.

    Scores in the same bin are treated as ties. The error is at most half of the fraud-legit pairs
    within bins that hold multiple distinct scores, so the bound comes from the histogram itself.
    Models whose error bound exceeds the tolerance fall back to the exact computation.
    """
    score = F.col("score")
    log_odds = F.coalesce(
        F.log(score) - F.log1p(-score), F.signum(score - 0.5) * _MAX_LOG_ODDS
    )
    score_bin = F.floor(
        F.greatest(log_odds, F.lit(-_MAX_LOG_ODDS)) * _BINS_PER_LOG_ODDS
    )
    bin_window = Window.partitionBy("model_name").orderBy(F.desc("bin"))
    unresolved_pairs = (
        F.col("is_mixed").cast("double") * F.col("frauds") * F.col("legits")
    )
    estimates = materialize(
        filter_labelled_scores(scores)
        .groupBy("model_name", score_bin.alias("bin"))
        .agg(
            F.count_if(is_fraud()).alias("frauds"),
            F.count_if(is_legit()).alias("legits"),
            (F.min(score) < F.max(score)).alias("is_mixed"),
        )
        .withColumn("running_frauds", F.sum("frauds").over(bin_window))
        .groupBy("model_name")
        .agg(
            *_class_sizes(),
            area_under_roc(),
            (F.sum(unresolved_pairs) / 2 <= tolerance * _pair_count()).alias(
                "is_close"
            ),
        )
    )
    within_tolerance = estimates.filter("is_close").drop("is_close")
    fallback_models = estimates.filter(~F.col("is_close")).select("model_name")
    if fallback_models.isEmpty():
        return within_tolerance
    return within_tolerance.unionByName(
        exact_auc(join_lookup(scores, fallback_models, "model_name", "left_semi"))
    )
