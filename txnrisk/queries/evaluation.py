"""Evaluate the serving models from their logged scores."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import curves, evaluation, significance
from txnrisk.queries.definitions import (
    FRAUD_COUNT_EXPR,
    LABELLED_SCORES_CTE,
    LEGIT_COUNT_EXPR,
    featured_sql,
)
from txnrisk.sources.tables import read_scores

CONFUSION_COUNT_EXPRS = """count(*) FILTER (class_label = 1 AND score > 0.5) AS tp,
    count(*) FILTER (class_label = 0 AND score > 0.5) AS fp,
    count(*) FILTER (class_label = 0 AND score <= 0.5) AS tn,
    count(*) FILTER (class_label = 1 AND score <= 0.5) AS fn"""

SCORING_HOUR_EXPR = "to_timestamp(floor(epoch(scored_at) / 3600) * 3600)"

# Cumulative true and false positives per model, using each labelled row's score as the threshold.
_THRESHOLD_COUNTS_CTE = f"""{LABELLED_SCORES_CTE},
at_or_above AS (
    SELECT model_name, class_label, score AS threshold,
        {FRAUD_COUNT_EXPR} OVER from_top AS tp, {LEGIT_COUNT_EXPR} OVER from_top AS fp,
        {FRAUD_COUNT_EXPR} OVER whole AS frauds, {LEGIT_COUNT_EXPR} OVER whole AS legits
    FROM judged
    WINDOW whole AS (PARTITION BY model_name),
        from_top AS (PARTITION BY model_name ORDER BY score DESC))"""


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return curves.exact_auc(read_scores(spark, data_dir))


AUC_ROC_SQL = f"""
WITH {LABELLED_SCORES_CTE},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mid_rank
    FROM judged)
SELECT model_name, {FRAUD_COUNT_EXPR} AS fraud_count, {LEGIT_COUNT_EXPR} AS legit_count,
    (avg(mid_rank) FILTER (class_label = 1) - ({FRAUD_COUNT_EXPR} + 1) / 2) / nullif({LEGIT_COUNT_EXPR}, 0) AS auc_roc
FROM ranked GROUP BY model_name"""


def auc_roc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.005, at a fraction of the cost of the exact AUC."""
    return curves.estimated_auc(read_scores(spark, data_dir))


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1, precision and recall, weighted by class support."""
    confusion_counts = evaluation.confusion_counts(read_scores(spark, data_dir))
    return evaluation.add_weighted_metrics(confusion_counts).drop(
        "tp", "fp", "tn", "fn"
    )


WEIGHTED_METRICS_SQL = f"""
WITH {LABELLED_SCORES_CTE},
cells AS (SELECT model_name, {CONFUSION_COUNT_EXPRS} FROM judged GROUP BY model_name),
classes(model_name, correct, labelled, predicted) AS (
    SELECT model_name, tp, tp + fn, tp + fp FROM cells
    UNION ALL SELECT model_name, tn, tn + fp, tn + fn FROM cells)
SELECT model_name, sum(labelled)::BIGINT AS row_count,
    sum(labelled * 2 * correct / greatest(labelled + predicted, 1)) / row_count AS weighted_f1,
    sum(labelled * correct / greatest(predicted, 1)) / row_count AS weighted_precision,
    sum(correct) / row_count AS weighted_recall
FROM classes GROUP BY model_name"""


def fraud_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-model confusion counts, fraud precision, recall, F1 and false positive rate."""
    return evaluation.add_fraud_metrics(
        evaluation.confusion_counts(read_scores(spark, data_dir))
    )


FRAUD_CLASS_METRICS_SQL = f"""
WITH {LABELLED_SCORES_CTE}, cells AS (SELECT model_name, {CONFUSION_COUNT_EXPRS} FROM judged GROUP BY model_name)
SELECT *, tp / greatest(tp + fp, 1) AS fraud_precision, tp / greatest(tp + fn, 1) AS fraud_recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS fraud_f1,
    fp / greatest(fp + tn, 1) AS false_alarm_rate
FROM cells"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's rows by actual and predicted class."""
    return evaluation.confusion_matrix(read_scores(spark, data_dir))


CONFUSION_MATRIX_SQL = f"""
WITH {LABELLED_SCORES_CTE}
SELECT model_name, class_label, (score > 0.5)::INTEGER AS predicted_fraud, count(*) AS row_count
FROM judged GROUP BY ALL"""


def confusion_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four labelled cells of the random forest's confusion matrix heatmap."""
    return evaluation.confusion_heatmap(read_scores(spark, data_dir))


CONFUSION_HEATMAP_SQL = f"""
WITH {LABELLED_SCORES_CTE},
grid(cell_name, actual_label, predicted_label, label, flagged) AS (VALUES
    ('TN', 'Actual Legit', 'Predicted Legit', 0, false),
    ('FP', 'Actual Legit', 'Predicted Fraud', 0, true),
    ('FN', 'Actual Fraud', 'Predicted Legit', 1, false),
    ('TP', 'Actual Fraud', 'Predicted Fraud', 1, true)),
cells AS (
    SELECT cell_name, actual_label, predicted_label, count(score) AS row_count
    FROM grid LEFT JOIN judged
        ON model_name = 'random_forest' AND class_label = label AND (score > 0.5) = flagged
    GROUP BY ALL)
SELECT *, row_count > max(row_count) OVER () / 2 AS above_half_max FROM cells"""


def roc_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on each model's ROC and precision-recall curves."""
    return curves.roc_pr_curve(read_scores(spark, data_dir))


ROC_PR_CURVE_SQL = f"""
WITH {_THRESHOLD_COUNTS_CTE}
SELECT DISTINCT model_name, threshold, tp, fp, tp / nullif(frauds, 0) AS fraud_recall,
    fp / nullif(legits, 0) AS false_alarm_rate, tp / (tp + fp) AS fraud_precision
FROM at_or_above"""


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's average precision, which suits imbalanced data better than ROC AUC."""
    return curves.average_precision(read_scores(spark, data_dir))


AVERAGE_PRECISION_SQL = f"""
WITH {_THRESHOLD_COUNTS_CTE}
SELECT model_name, {FRAUD_COUNT_EXPR} AS fraud_count, avg(class_label) AS base_rate,
    avg(tp / (tp + fp)) FILTER (class_label = 1) AS average_precision
FROM at_or_above GROUP BY model_name"""


def recall_target_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's thresholds for 80, 90, 95 and 99% fraud recall, with their error counts."""
    return curves.recall_thresholds(read_scores(spark, data_dir))


RECALL_THRESHOLDS_SQL = f"""
WITH {_THRESHOLD_COUNTS_CTE},
targets AS (SELECT *, unnest([80, 90, 95, 99]) AS target_pct FROM at_or_above WHERE frauds > 0)
SELECT model_name, target_pct, threshold, tp, fp, frauds - tp AS fn,
    tp / frauds AS fraud_recall, tp / (tp + fp) AS fraud_precision
FROM targets WHERE 100 * tp >= target_pct * frauds
QUALIFY row_number() OVER (PARTITION BY model_name, target_pct ORDER BY threshold DESC) = 1"""


def cheapest_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold per model that minimizes the total cost of missed frauds and alerts."""
    return curves.min_cost_thresholds(read_scores(spark, data_dir))


CHEAPEST_THRESHOLDS_SQL = f"""
WITH {LABELLED_SCORES_CTE},
priced AS (
    SELECT *, if(class_label = 1 AND amount > 0, floor(amount * 100 + 0.5), 0) AS cents
    FROM judged),
outcomes AS (
    SELECT model_name, score AS threshold, count(*) OVER from_top AS alerts,
        {FRAUD_COUNT_EXPR} OVER from_top AS caught_frauds,
        {FRAUD_COUNT_EXPR} OVER whole - caught_frauds AS missed_frauds,
        (sum(cents) OVER whole - sum(cents - 500) OVER from_top) / 100 AS total_cost,
        sum(cents - 500) OVER from_top / 100 AS saving
    FROM priced
    WINDOW whole AS (PARTITION BY model_name),
        from_top AS (PARTITION BY model_name ORDER BY score DESC)
    UNION ALL
    SELECT model_name, NULL, 0, 0, {FRAUD_COUNT_EXPR}, sum(cents) / 100, 0 FROM priced GROUP BY model_name)
FROM outcomes
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY total_cost, alerts) = 1"""


def missed_fraud_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's errors by amount bucket and time of day."""
    return evaluation.errors_by_segment(read_scores(spark, data_dir))


ERRORS_BY_SEGMENT_SQL = f"""
WITH {LABELLED_SCORES_CTE}, {featured_sql("segmented", "judged")},
cells AS (
    SELECT model_name, amount_bucket, is_night, {CONFUSION_COUNT_EXPRS},
        coalesce(sum(amount) FILTER (class_label = 1 AND score <= 0.5), 0) AS missed_amount
    FROM segmented GROUP BY ALL)
SELECT model_name, amount_bucket, is_night, tp AS caught_frauds, fn AS missed_frauds,
    fp AS false_alarms, missed_amount
FROM cells"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed fraud rates, which diverge widely under class weighting."""
    return evaluation.calibration(read_scores(spark, data_dir))


CALIBRATION_SQL = f"""
WITH {LABELLED_SCORES_CTE}
SELECT model_name, least(floor(10 * score), 9)::INTEGER AS score_bin, count(*) AS row_count,
    {FRAUD_COUNT_EXPR} AS fraud_count, avg(score) AS mean_score, {FRAUD_COUNT_EXPR} / count(*) AS observed_rate,
    avg(pow(score - class_label, 2)) AS brier_score
FROM judged GROUP BY ALL"""


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments in each class flagged by both models, only one, or neither."""
    return evaluation.model_disagreement(read_scores(spark, data_dir))


MODEL_DISAGREEMENT_SQL = """
WITH per_payment AS (
    SELECT max(class_label) AS class_label,
        last(score ORDER BY scored_at, score) FILTER (model_name = 'logistic_regression') AS lr,
        last(score ORDER BY scored_at, score) FILTER (model_name = 'random_forest') AS rf
    FROM score_log
    WHERE score IS NOT NULL AND model_name IN ('logistic_regression', 'random_forest')
    GROUP BY txn_id)
SELECT class_label, (lr > 0.5)::INTEGER AS lr_flag, (rf > 0.5)::INTEGER AS rf_flag,
    count(*) AS txn_count, avg(abs(lr - rf)) AS mean_score_gap
FROM per_payment GROUP BY ALL"""


def model_gap_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DeLong's test on the models' ROC AUC difference, which is noisy when frauds are rare."""
    return significance.delong_auc_test(read_scores(spark, data_dir))


AUC_GAP_SQL = f"""
WITH {LABELLED_SCORES_CTE},
latest AS (
    SELECT txn_id, max(class_label) AS class_label,
        last(score ORDER BY scored_at, score) FILTER (model_name = 'logistic_regression') AS lr,
        last(score ORDER BY scored_at, score) FILTER (model_name = 'random_forest') AS rf
    FROM judged WHERE model_name IN ('logistic_regression', 'random_forest')
    GROUP BY txn_id HAVING lr IS NOT NULL AND rf IS NOT NULL),
pairs AS (
    SELECT fraud.txn_id AS fraud, legit.txn_id AS legit,
        (sign(fraud.lr - legit.lr) + 1) / 2 AS lr, (sign(fraud.rf - legit.rf) + 1) / 2 AS rf
    FROM latest fraud, latest legit WHERE fraud.class_label = 1 AND legit.class_label = 0),
spread AS (
    SELECT sqrt(
        (SELECT var_samp(d) / count(*) FROM (SELECT avg(rf - lr) AS d FROM pairs GROUP BY fraud))
        + (SELECT var_samp(d) / count(*) FROM (SELECT avg(rf - lr) AS d FROM pairs GROUP BY legit))
    ) AS gap_std_error),
areas AS (SELECT avg(lr) AS lr_auc, avg(rf) AS rf_auc FROM pairs, spread WHERE gap_std_error >= 0)
SELECT *, CASE WHEN rf_auc - lr_auc > 1.96 * gap_std_error THEN 'random_forest'
    WHEN lr_auc - rf_auc > 1.96 * gap_std_error THEN 'logistic_regression'
    ELSE 'undecided' END AS better_model
FROM (SELECT {FRAUD_COUNT_EXPR} AS fraud_count, {LEGIT_COUNT_EXPR} AS legit_count FROM latest), areas, spread"""


def hourly_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten payments per hour by random forest score, for analyst review."""
    return evaluation.top_scores_per_hour(read_scores(spark, data_dir))


HOURLY_QUEUE_SQL = f"""
WITH latest AS (
    SELECT txn_id, score, {SCORING_HOUR_EXPR} AS hour_start
    FROM score_log WHERE score IS NOT NULL AND model_name = 'random_forest'
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY scored_at DESC, score DESC) = 1)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY score DESC, txn_id))::INTEGER
        AS queue_rank,
    txn_id, score
FROM latest QUALIFY queue_rank <= 10"""
