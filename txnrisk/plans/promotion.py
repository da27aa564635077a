"""Retrain on corrected labels and promote the candidate only if it beats the serving model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.features import is_scorable
from txnrisk.ml.store import SavedModel, load_model, put_in_service
from txnrisk.operators.curves import exact_auc
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.labels import apply_reports
from txnrisk.operators.ordering import latest_per_key
from txnrisk.plans.models import train_candidate
from txnrisk.plans.silver import to_silver_rows
from txnrisk.schema import LEGIT
from txnrisk.settings import DEFAULT_TRAINING, TrainingSettings
from txnrisk.sources.lake import Lake, gold
from txnrisk.sources.small import create_small_df

log = logging.getLogger(__name__)

PROMOTION_SCORES = gold("promotion_scores")
PROMOTIONS = gold("promotions")

_DECISION_SCHEMA = (
    "role string, model_version string, training_rows long, training_frauds long, auc_roc double,"
    " promoted boolean, candidate_version string"
)


def retrain(
    lake: Lake,
    history: DataFrame,
    deliveries: DataFrame,
    reports: DataFrame,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> bool:
    """Train a candidate on the relabelled history and return whether it was promoted.

    To avoid data leakage, both models are evaluated on a holdout set of delivered payments absent
    from the history, labelled legitimate unless a report says otherwise. Promotion requires a
    strictly higher ROC AUC. The scores and an audit record of the decision are written to Gold.
    """
    serving = load_model(lake)
    # Pin the serving version; an unpinned lake would serve the candidate as soon as it is saved.
    put_in_service(lake, serving.version)
    relabelled_df = to_silver_rows(apply_reports(history, reports), serving.rules)
    candidate = load_model(
        lake, train_candidate(lake, relabelled_df, settings, serving.rules)
    )
    models = {"serving": serving, "candidate": candidate}

    scores = lake.write(
        PROMOTION_SCORES,
        _score_with_models(_get_unseen_payments(history, deliveries, reports), models),
    )
    unpivoted_df = scores.unpivot(
        "class_label", scores.columns[2:], "model_name", "score"
    )
    auc_by_column = {
        row.model_name: row.auc_roc for row in exact_auc(unpivoted_df).collect()
    }
    auc = {role: auc_by_column.get(f"{role}_probability") for role in models}
    promoted = None not in auc.values() and auc["candidate"] > auc["serving"]

    decision_rows = [
        (
            role,
            model.version,
            *model.training_counts,
            auc[role],
            promoted,
            candidate.version,
        )
        for role, model in models.items()
    ]
    decision_df = create_small_df(lake.spark, decision_rows, _DECISION_SCHEMA)
    lake.write_partitions(PROMOTIONS, decision_df, "candidate_version")
    if promoted:
        put_in_service(lake, candidate.version)
    log.info(
        "ROC AUC %s; the candidate was %s",
        auc,
        "promoted" if promoted else "not promoted",
    )
    return promoted


def _get_unseen_payments(
    history: DataFrame, deliveries: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the latest delivery of each new payment with its label, dropping unscorable rows."""
    delivered_ids = deliveries.select("txn_id").distinct()
    existing_ids = join_lookup(
        history.select("txn_id"), delivered_ids, "txn_id", "left_semi"
    ).distinct()
    unseen_df = join_lookup(deliveries, existing_ids, "txn_id", "left_anti")
    latest_df = latest_per_key(unseen_df, "txn_id", ["received_at"]).filter(
        is_scorable()
    )
    return apply_reports(latest_df.withColumn("class_label", F.lit(LEGIT)), reports)


def _score_with_models(payments: DataFrame, models: dict[str, SavedModel]) -> DataFrame:
    for role, model in models.items():
        probability = F.col("fraud_probability").alias(f"{role}_probability")
        payments = model.score(payments).select(*payments.columns, probability)
    return payments.select(
        "txn_id", "class_label", *(f"{role}_probability" for role in models)
    )
