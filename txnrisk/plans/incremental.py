"""Update the Gold KPI tables incrementally, without reprocessing earlier payments.

Each batch is merged into the persisted state from earlier batches or a full build. Late-arriving
rows are aggregated into the summary row for their event hour.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.cluster import materialize, new_scratch_path
from txnrisk.functions.clock import utc_date
from txnrisk.operators import kpis
from txnrisk.operators.features import add_features
from txnrisk.operators.joins import join_lookup
from txnrisk.operators.profiling import count_rows_per_load
from txnrisk.plans.gold import KPI_TABLES, publish_kpis, write_kpis
from txnrisk.plans.gold_state import GoldState
from txnrisk.schema import INGESTION_TIMESTAMP
from txnrisk.settings import FeatureRules
from txnrisk.sources.files import HadoopFileSystem
from txnrisk.sources.lake import Lake, gold

log = logging.getLogger(__name__)


def list_applied_batches(lake: Lake) -> list[str]:
    """Return the names of the batches applied since the last full build, in order."""
    return GoldState.read(lake).batches


def apply_batch(
    lake: Lake, batch_name: str, payments: DataFrame, rules: FeatureRules | None = None
) -> None:
    """Apply a batch of payments to Gold. An already applied batch name is skipped without a scan.

    ``rules`` can be chosen only before Gold is first built; after that, the stored rules apply.
    """
    state = _recover_state(lake, rules)
    if batch_name in state.batches:
        log.info("batch %s has been applied before", batch_name)
    else:
        _commit_batch(lake, state, batch_name, payments)


def apply_daily_loads(
    lake: Lake, bronze: DataFrame, rules: FeatureRules | None = None
) -> None:
    """Apply pending loads to Gold, in one batch per UTC date, oldest first.

    A load is the set of rows sharing an ingestion_timestamp. ``bronze`` may hold the full history
    or only recent loads, and the job can run at any time of day. For an already applied load, only
    the timestamp is read, and ValueError is raised if its row count has increased. Pending loads
    are staged in a single scan, pruned to the columns Gold needs and partitioned by date.
    """
    state = _recover_state(lake, rules)
    columns = [
        name
        for name in (*kpis.SOURCE_COLUMNS, INGESTION_TIMESTAMP)
        if name in bronze.columns
    ]
    pending_df = _filter_unapplied_loads(lake, state, bronze.select(*columns))

    scratch_path = new_scratch_path(lake.spark)
    fs = HadoopFileSystem(lake.spark, scratch_path)
    with fs.own_folder(beside=scratch_path) as staging_dir:
        dated_df = pending_df.withColumn("date", utc_date(INGESTION_TIMESTAMP))
        dated_df.write.parquet(staging_dir, partitionBy="date")
        reader = lake.spark.read.schema(pending_df.schema)
        for entry in fs.names_in(staging_dir):
            if entry.startswith("date="):
                payments = reader.parquet(f"{staging_dir}/{entry}")
                state = _commit_batch(
                    lake, state, entry.removeprefix("date="), payments
                )

    # If nothing has been loaded yet, create empty tables so that readers can still query them.
    if not state.generation:
        write_kpis(lake, add_features(bronze.limit(0), state.rules), state.rules)


def _recover_state(lake: Lake, rules: FeatureRules | None) -> GoldState:
    """Return the state to resume from, republishing KPI tables left stale by an interrupted job."""
    state = GoldState.read(lake)
    if not state.generation:
        if any(lake.is_complete(gold(name)) for name in KPI_TABLES):
            raise ValueError(
                "these KPI tables have no state to add to; rebuild them from Silver"
            )
        return replace(state, rules=rules or state.rules)
    if rules not in (None, state.rules):
        raise ValueError("Gold was built under other rules; rebuild it to change them")
    if any(
        lake.notes(gold(name)).get("generation") != state.generation
        for name in KPI_TABLES
    ):
        publish_kpis(lake, state)
    return state


def _filter_unapplied_loads(
    lake: Lake, state: GoldState, bronze: DataFrame
) -> DataFrame:
    if state.loads is None:
        return bronze
    applied_loads = lake.read(state.loads).withColumnRenamed("row_count", "known_rows")
    input_loads = materialize(
        count_rows_per_load(bronze).join(applied_loads, INGESTION_TIMESTAMP, "left")
    )
    if changed_load := input_loads.filter(
        F.col("row_count") > F.col("known_rows")
    ).first():
        raise ValueError(
            f"the load of {changed_load[INGESTION_TIMESTAMP]} has gained rows; rebuild Gold in full"
        )
    pending_loads = input_loads.filter(F.col("known_rows").isNull()).select(
        INGESTION_TIMESTAMP
    )
    (min_micros,) = pending_loads.agg(F.min(F.unix_micros(INGESTION_TIMESTAMP))).first()
    # Predicate pushdown on this lower bound skips the Parquet files of earlier loads.
    recent_df = bronze.filter(
        F.col(INGESTION_TIMESTAMP) >= F.timestamp_micros(F.lit(min_micros).cast("long"))
    )
    return join_lookup(recent_df, pending_loads, INGESTION_TIMESTAMP, "left_semi")


def _commit_batch(
    lake: Lake, prev_state: GoldState, batch_name: str, payments: DataFrame
) -> GoldState:
    """Merge the payments into a new state generation, commit it and publish the KPI tables."""
    batches = list(dict.fromkeys([*prev_state.batches, batch_name]))
    state = replace(prev_state, generation=prev_state.generation + 1, batches=batches)
    state = replace(state, loads=state.table("loads"))
    load_counts = count_rows_per_load(payments)
    if prev_state.loads:
        by_load = load_counts.unionByName(lake.read(prev_state.loads)).groupBy(
            INGESTION_TIMESTAMP
        )
        load_counts = by_load.agg(F.sum("row_count").alias("row_count"))
    lake.write(state.loads, load_counts)

    batch_df = payments.dropDuplicates(["txn_id"]) if state.unique_txn_id else payments
    features_df = add_features(batch_df, state.rules)
    summary = kpis.summarize(features_df, state.rules)
    prev_top_frauds = None
    if prev_state.generation:
        summary = kpis.summarize(
            summary.unionByName(lake.read(prev_state.table("summary")))
        )
        prev_top_frauds = lake.read(prev_state.table("top_frauds"))
    state.write(
        lake, summary, kpis.top_frauds(features_df, earlier_top=prev_top_frauds)
    )
    publish_kpis(lake, state)
    return state
