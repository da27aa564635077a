"""Bronze to Silver: add engineered features and class weights, and partition by class label.

Silver's commit marker records the feature rules used to build it, for downstream jobs to reuse.
"""

import logging
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.balancing import ClassCounts, add_class_weight
from txnrisk.operators.deliveries import upsert_deliveries
from txnrisk.operators.features import add_features
from txnrisk.operators.labels import apply_reports, find_unmatched_reports
from txnrisk.operators.profiling import count_rows_per_load
from txnrisk.schema import PAYMENT_COLUMNS, ROW_KEY, SILVER_COLUMNS
from txnrisk.settings import DEFAULT_RULES, FeatureRules
from txnrisk.sources.lake import SILVER, Lake, expect_metric, generate_version_id

log = logging.getLogger(__name__)

UNMATCHED_REPORTS = "silver/unmatched_reports"

# Row-level metadata that makes the report and delivery merges safe to rerun.
_MERGE_COLUMNS = ("previous_label", "verdict", "origin", "received_at")
_DERIVED_COLUMNS = tuple(name for name in SILVER_COLUMNS if name not in PAYMENT_COLUMNS)


def to_silver_rows(
    payments: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    class_counts: ClassCounts | None = None,
) -> DataFrame:
    """Transform payments to the Silver schema, keeping duplicate and incomplete rows."""
    df = add_class_weight(add_features(payments, rules), class_counts)
    output_columns = ("txn_id", *SILVER_COLUMNS, ROW_KEY, *_MERGE_COLUMNS)
    return df.select(*(name for name in output_columns if name in df.columns))


def build_silver(
    lake: Lake,
    bronze: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    *,
    drop_copies: bool = False,
    sources: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite Silver and validate its total and per-class row counts against Bronze.

    Partitioning by class enables partition pruning for fraud-only reads. ``drop_copies``
    deduplicates on txn_id, which is required for merging deliveries. ``sources`` holds the versions
    of the lake tables that ``bronze`` was read from, if any.
    """
    payments = bronze.dropDuplicates(["txn_id"]) if drop_copies else bronze
    if drop_copies:
        payments = _use_txn_id_as_row_key(payments)
    class_counts = ClassCounts.of(payments)
    log.info("building Silver from %s", class_counts)
    loads_table = record_loads(lake, bronze)
    return lake.write(
        SILVER,
        to_silver_rows(payments, rules, class_counts),
        partition_by="class_label",
        check=expect_metric(ClassCounts.of, class_counts),
        notes={
            "rules": asdict(rules),
            "unique_txn_id": drop_copies,
            "loads": loads_table,
        },
        sources=sources,
    )


def record_loads(lake: Lake, payments: DataFrame) -> str:
    """Write per-load row counts to a new table so that Gold never applies a load twice."""
    table = f"state/loads/{generate_version_id()}"
    lake.write(table, count_rows_per_load(payments))
    return table


def read_silver_rules(lake: Lake) -> FeatureRules:
    """Return the feature rules used to build the Silver table."""
    return FeatureRules.from_json(lake.notes(SILVER).get("rules", {}))


def merge_reports(lake: Lake, reports: DataFrame) -> DataFrame:
    """Relabel Silver from fraud reports, moving rows to their new class partitions.

    Reports with no matching payment are stored separately and retried on the next report merge.
    """
    return merge(lake, reports=reports)


def merge_deliveries(lake: Lake, deliveries: DataFrame) -> DataFrame:
    """Upsert new payments and corrections from the live feed into Silver."""
    return merge(lake, deliveries=deliveries)


def merge(
    lake: Lake, deliveries: DataFrame | None = None, reports: DataFrame | None = None
) -> DataFrame:
    """Merge deliveries and then reports into Silver in a single rewrite.

    The whole table is rewritten because any relabelled or inserted row changes all class weights.
    """
    lake.finish_replace(SILVER)
    payments = lake.read(SILVER).drop(*_DERIVED_COLUMNS)
    if "txn_id" not in payments.columns:
        raise ValueError("this Silver table has no txn_id to merge on")
    if deliveries is not None:
        if not lake.notes(SILVER)["unique_txn_id"]:
            raise ValueError(
                "deliveries can be merged only into Silver built with drop_copies"
            )
        payments = _use_txn_id_as_row_key(
            upsert_deliveries(payments.drop(ROW_KEY), deliveries)
        )
    if reports is not None:
        lake.finish_replace(UNMATCHED_REPORTS)
        if lake.is_complete(UNMATCHED_REPORTS):
            reports = reports.unionByName(lake.read(UNMATCHED_REPORTS))
        payments = apply_reports(payments, reports)

    # Count the classes first, as the weights depend on them. This pass reads only IDs and labels.
    class_counts = ClassCounts.of(payments)
    log.info("Silver after the merge: %s", class_counts)
    silver = to_silver_rows(payments, read_silver_rules(lake), class_counts)
    check = expect_metric(ClassCounts.of, class_counts)
    merged_df = lake.replace(SILVER, silver, partition_by="class_label", check=check)
    if reports is not None:
        lake.replace(UNMATCHED_REPORTS, find_unmatched_reports(reports, merged_df))
    return merged_df


def _use_txn_id_as_row_key(payments: DataFrame) -> DataFrame:
    """Set the row key to txn_id, which is unique after deduplication and stable across merges."""
    return payments.withColumn(ROW_KEY, F.col("txn_id"))
