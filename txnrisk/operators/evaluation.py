"""Evaluate fraud scores at the alert threshold.

Scores are rows of model_name, class_label and score, the predicted probability of fraud. They may
come from the production scoring log or from a newly trained model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import features
from txnrisk.functions.clock import utc_hour
from txnrisk.functions.features import is_flagged, is_fraud, is_legit
from txnrisk.functions.measures import divide_or_zero, sum_where
from txnrisk.operators.ordering import latest_per_key, top_per_group
from txnrisk.schema import LOGISTIC_REGRESSION, RANDOM_FOREST
from txnrisk.settings import DEFAULT_RULES, FeatureRules

# Name, row label and column label of each cell in the confusion matrix heatmap.
_HEATMAP_CELLS = (
    ("TN", "Actual Legit", "Predicted Legit"),
    ("FP", "Actual Legit", "Predicted Fraud"),
    ("FN", "Actual Fraud", "Predicted Legit"),
    ("TP", "Actual Fraud", "Predicted Fraud"),
)


def filter_labelled_scores(scores: DataFrame) -> DataFrame:
    """Return the rows that have both a score and a known label."""
    return scores.filter(F.col("score").isNotNull() & features.is_labelled())


def confusion_conditions() -> dict[str, Column]:
    """Return the predicates for tp, fp, tn and fn, with fraud as the positive class."""
    return {
        "tp": is_fraud() & is_flagged(),
        "fp": is_legit() & is_flagged(),
        "tn": is_legit() & ~is_flagged(),
        "fn": is_fraud() & ~is_flagged(),
    }


def confusion_count_exprs() -> dict[str, Column]:
    """Return aggregate expressions that count tp, fp, tn and fn."""
    return {
        name: F.count_if(condition).alias(name)
        for name, condition in confusion_conditions().items()
    }


def confusion_counts(scores: DataFrame) -> DataFrame:
    """Count tp, fp, tn and fn per model. All threshold metrics derive from these counts."""
    return (
        filter_labelled_scores(scores)
        .groupBy("model_name")
        .agg(*confusion_count_exprs().values())
    )


def _class_metrics(tp_col: str, fp_col: str, fn_col: str) -> dict[str, Column]:
    tp = F.col(tp_col)
    fp = F.col(fp_col)
    fn = F.col(fn_col)
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def add_fraud_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 of the fraud class, and the false alarm rate."""
    metrics = {
        f"fraud_{name}": value
        for name, value in _class_metrics("tp", "fp", "fn").items()
    }
    false_alarm_rate = divide_or_zero(F.col("fp"), F.col("fp") + F.col("tn"))
    return counts.withColumns({**metrics, "false_alarm_rate": false_alarm_rate})


def add_weighted_metrics(counts: DataFrame) -> DataFrame:
    """Add F1, precision and recall averaged over both classes, weighted by support.

    Legitimate payments dominate these metrics, and weighted recall is equal to accuracy.
    """
    fraud_metrics = _class_metrics("tp", "fp", "fn")
    legit_metrics = _class_metrics("tn", "fn", "fp")
    n_fraud = F.col("tp") + F.col("fn")
    n_legit = F.col("tn") + F.col("fp")
    weighted_metrics = {
        f"weighted_{name}": (
            n_fraud * fraud_metrics[name] + n_legit * legit_metrics[name]
        )
        / (n_fraud + n_legit)
        for name in ("f1", "precision", "recall")
    }
    return counts.withColumns({"row_count": n_fraud + n_legit, **weighted_metrics})


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Count rows by model, true class and predicted class. Empty cells are omitted."""
    predicted = is_flagged().cast("int").alias("predicted_fraud")
    grouped = filter_labelled_scores(scores).groupBy(
        "model_name", "class_label", predicted
    )
    return grouped.agg(F.count("*").alias("row_count"))


def confusion_heatmap(scores: DataFrame, model_name: str = RANDOM_FOREST) -> DataFrame:
    """Return a model's four labelled heatmap cells. above_half_max marks those to shade dark."""
    count_exprs = confusion_count_exprs()
    cells = [
        F.struct(
            F.lit(name).alias("cell_name"),
            F.lit(actual).alias("actual_label"),
            F.lit(predicted).alias("predicted_label"),
            F.col(name.lower()).alias("row_count"),
            (2 * F.col(name.lower()) > F.greatest(*count_exprs)).alias(
                "above_half_max"
            ),
        )
        for name, actual, predicted in _HEATMAP_CELLS
    ]
    model_scores = filter_labelled_scores(scores).filter(
        F.col("model_name") == model_name
    )
    return model_scores.agg(*count_exprs.values()).select(F.inline(F.array(*cells)))


def errors_by_segment(
    scores: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate tp, fn, fp and the missed fraud amount by model, amount bucket and night flag."""
    count_exprs = confusion_count_exprs()
    return (
        filter_labelled_scores(scores)
        .groupBy(
            "model_name",
            features.amount_bucket(rules).alias("amount_bucket"),
            features.is_night(rules).alias("is_night"),
        )
        .agg(
            count_exprs["tp"].alias("caught_frauds"),
            count_exprs["fn"].alias("missed_frauds"),
            count_exprs["fp"].alias("false_alarms"),
            sum_where(is_fraud() & ~is_flagged(), "amount").alias("missed_amount"),
        )
    )


def calibration(scores: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare the mean score with the observed fraud rate in equal-width score bins."""
    score = F.col("score")
    label = F.col("class_label")
    score_bin = (
        F.least(F.floor(score * n_bins), F.lit(n_bins - 1))
        .cast("int")
        .alias("score_bin")
    )
    return (
        filter_labelled_scores(scores)
        .groupBy("model_name", score_bin)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_fraud()).alias("fraud_count"),
            F.avg(score).alias("mean_score"),
            F.avg(label).alias("observed_rate"),
            F.avg((score - label) * (score - label)).alias("brier_score"),
        )
    )


def pivot_latest_scores(scores: DataFrame) -> DataFrame:
    """Return each payment's label and latest lr_score and rf_score, taking the highest on ties."""

    def latest_score(model_name: str) -> Column:
        timestamped_score = F.when(
            F.col("model_name") == model_name, F.struct("scored_at", "score")
        )
        return F.max(timestamped_score)["score"]

    return (
        scores.filter(F.col("model_name").isin(LOGISTIC_REGRESSION, RANDOM_FOREST))
        .filter(F.col("score").isNotNull())
        .groupBy("txn_id")
        .agg(
            F.max("class_label").alias("class_label"),
            latest_score(LOGISTIC_REGRESSION).alias("lr_score"),
            latest_score(RANDOM_FOREST).alias("rf_score"),
        )
    )


def model_disagreement(scores: DataFrame) -> DataFrame:
    """Count payments by label and by each model's latest prediction."""
    return (
        pivot_latest_scores(scores)
        .groupBy(
            "class_label",
            is_flagged("lr_score").cast("int").alias("lr_flag"),
            is_flagged("rf_score").cast("int").alias("rf_flag"),
        )
        .agg(
            F.count("*").alias("txn_count"),
            F.avg(F.abs(F.col("lr_score") - F.col("rf_score"))).alias("mean_score_gap"),
        )
    )


def top_scores_per_hour(
    scores: DataFrame, model_name: str = RANDOM_FOREST, places: int = 10
) -> DataFrame:
    """Return the highest-scoring payments per UTC hour, using only each payment's latest score."""
    model_scores = scores.filter(
        (F.col("model_name") == model_name) & F.col("score").isNotNull()
    )
    model_scores = model_scores.select("txn_id", "scored_at", "score")
    latest = latest_per_key(model_scores, "txn_id", ["scored_at", "score"])
    ranked = top_per_group(
        latest.withColumn("hour_start", utc_hour("scored_at")),
        ["hour_start"],
        [F.desc("score"), F.asc("txn_id")],
        places,
        "queue_rank",
    )
    return ranked.select("hour_start", "queue_rank", "txn_id", "score")
