"""Statistical significance testing for the difference between two models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.cluster import materialize
from txnrisk.functions.features import is_fraud, is_legit
from txnrisk.operators.curves import cumulative_counts_by_threshold
from txnrisk.operators.evaluation import filter_labelled_scores, pivot_latest_scores
from txnrisk.operators.joins import join_lookup
from txnrisk.schema import LOGISTIC_REGRESSION, RANDOM_FOREST


def delong_auc_test(scores: DataFrame, z_critical: float = 1.96) -> DataFrame:
    """Compute each model's ROC AUC on payments scored by both, and test which is better.

    Implements the paired test of DeLong et al. (1988). A payment's placement value is the fraction
    of its fraud-legitimate pairs that a model orders correctly, computed from ranks without
    generating the pairs. The statistics are null unless each class has at least two payments.
    """
    payments = materialize(
        pivot_latest_scores(filter_labelled_scores(scores)).dropna().drop("txn_id")
    )
    by_model = payments.unpivot(
        "class_label", ["lr_score", "rf_score"], "model", "score"
    )
    legits_below = F.col("total_legits") - F.col("running_legits") + F.col("legits") / 2
    frauds_above = F.col("running_frauds") - F.col("frauds") / 2
    placements = cumulative_counts_by_threshold(by_model, "model", "score").select(
        *("model", "score"),
        F.try_divide(legits_below, "total_legits").alias("of_fraud"),
        F.try_divide(frauds_above, "total_frauds").alias("of_legit"),
    )
    for model in ("lr_score", "rf_score"):
        columns = F.col("score").alias(model), "of_fraud", "of_legit"
        model_placements = placements.filter(F.col("model") == model).select(*columns)
        placement = F.when(is_fraud(), F.col("of_fraud")).otherwise(F.col("of_legit"))
        payments = join_lookup(payments, model_placements, model).withColumn(
            model, placement
        )
        payments = payments.drop("of_fraud", "of_legit")

    placement_diff = F.col("rf_score") - F.col("lr_score")
    fraud_count = F.count_if(is_fraud())
    legit_count = F.count_if(is_legit())

    def variance_of_mean(in_class: Column) -> Column:
        return F.try_divide(
            F.var_samp(F.when(in_class, placement_diff)), F.count_if(in_class)
        )

    std_error = F.sqrt(variance_of_mean(is_fraud()) + variance_of_mean(is_legit()))
    better_model = F.when(F.avg(placement_diff) > 0, RANDOM_FOREST).otherwise(
        LOGISTIC_REGRESSION
    )
    is_significant = F.abs(F.avg(placement_diff)) > z_critical * std_error
    return payments.agg(
        fraud_count.alias("fraud_count"),
        legit_count.alias("legit_count"),
        F.when(std_error.isNotNull(), F.avg("lr_score")).alias("lr_auc"),
        F.when(std_error.isNotNull(), F.avg("rf_score")).alias("rf_auc"),
        std_error.alias("gap_std_error"),
        F.when(is_significant, better_model)
        .otherwise("undecided")
        .alias("better_model"),
    )
