"""Silver to Gold: build the seven KPI tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.cluster import run_concurrently
from txnrisk.functions.features import is_fraud
from txnrisk.functions.measures import sum_where
from txnrisk.operators import kpis
from txnrisk.operators.features import to_csv_names
from txnrisk.plans.gold_state import GoldState
from txnrisk.plans.silver import record_loads, read_silver_rules
from txnrisk.schema import ROW_KEY
from txnrisk.settings import DEFAULT_RULES, FeatureRules
from txnrisk.sources.lake import SILVER, Lake, expect_metric, expect_row_count, gold

SILVER_VIEW = "transactions"

# Maps each aggregated KPI table to its grouping key in the summary table.
_ROW_KEYS = {
    "fraud_summary": "class_label",
    "hourly_fraud": "hour_of_day",
    "daily_fraud": "day_number",
    "amount_buckets": "amount_bucket",
    "night_vs_day": "is_night",
    "cumulative_fraud": "hour_of_day",
}

KPI_TABLES = (*_ROW_KEYS, "top_frauds")


def register_silver_view(lake: Lake, *, csv_names: bool = False) -> DataFrame:
    """Register the Silver table as the temporary view ``transactions``.

    With ``csv_names``, the view uses the source CSV column names: Time, V1, Amount, Class.
    """
    silver = lake.read(SILVER).drop(ROW_KEY)
    silver = to_csv_names(silver) if csv_names else silver
    silver.createOrReplaceTempView(SILVER_VIEW)
    return silver


def build_gold(lake: Lake) -> dict[str, DataFrame]:
    """Overwrite the KPI tables from Silver, using its feature rules, and return them by name.

    Scans five columns of Silver once, then rereads only the fraud partition for the top frauds.
    Also persists the Gold state so that later loads can be applied incrementally.
    """
    sources = lake.versions(SILVER)
    metadata = lake.notes(SILVER)
    silver = register_silver_view(lake)
    origin = {name: metadata.get(name) for name in ("loads", "unique_txn_id")}
    return publish_kpis(
        lake, _reset_state(lake, silver, read_silver_rules(lake), **origin), sources
    )


def write_kpis(
    lake: Lake, features_df: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Overwrite the KPI tables from a DataFrame of payments with engineered features."""
    loads_table = record_loads(lake, features_df)
    return publish_kpis(lake, _reset_state(lake, features_df, rules, loads=loads_table))


def _reset_state(
    lake: Lake, features_df: DataFrame, rules: FeatureRules, **origin
) -> GoldState:
    state = GoldState(GoldState.read(lake).generation + 1, rules, **origin)
    state.write(lake, kpis.summarize(features_df, rules), kpis.top_frauds(features_df))
    return state


def publish_kpis(
    lake: Lake, state: GoldState, sources: Mapping[str, str | None] | None = None
) -> dict[str, DataFrame]:
    """Write the KPI tables from a persisted state, validating their row and fraud counts."""
    # The summary has only a few hundred rows, so coalesce it to one partition to avoid shuffles.
    summary = lake.read(state.table("summary")).coalesce(1)
    rules = state.rules
    tables = {
        "fraud_summary": kpis.fraud_summary(summary),
        "hourly_fraud": kpis.hourly_fraud(summary),
        "daily_fraud": kpis.daily_fraud(summary),
        "amount_buckets": kpis.amount_buckets(summary, rules),
        "night_vs_day": kpis.night_vs_day(summary, rules),
        "cumulative_fraud": kpis.cumulative_fraud(summary),
        "top_frauds": lake.read(state.table("top_frauds")),
    }
    group_counts = (
        F.count_distinct(F.struct(key)).alias(name) for name, key in _ROW_KEYS.items()
    )
    expected = summary.agg(
        sum_where(is_fraud(), "txns").alias("frauds"), *group_counts
    ).first()

    def write_table(name: str) -> DataFrame:
        def count_rows_and_frauds(df: DataFrame) -> tuple[int, int]:
            return tuple(
                df.coalesce(1).agg(F.count("*"), _fraud_count_expr(name)).first()
            )

        if name in _ROW_KEYS:
            check = expect_metric(
                count_rows_and_frauds, (expected[name], expected.frauds)
            )
        else:
            check = expect_row_count(tables[name].count())
        metadata = {"generation": state.generation}
        return lake.write(
            gold(name), tables[name], check=check, notes=metadata, sources=sources
        )

    return run_concurrently(lake.spark, write_table, tables)


def gold_inventory(lake: Lake) -> DataFrame:
    """Return the row count and the number of frauds covered for each KPI table."""
    table_counts = [
        lake.read(gold(name)).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            _fraud_count_expr(name).alias("frauds_covered"),
        )
        for name in KPI_TABLES
    ]
    return reduce(DataFrame.unionByName, table_counts)


def _fraud_count_expr(table_name: str) -> Column:
    if table_name == "top_frauds":
        return F.count("*")
    if table_name == "fraud_summary":
        return sum_where(is_fraud(), "total_transactions")
    column = "hourly_frauds" if table_name == "cumulative_fraud" else "fraud_count"
    return F.coalesce(F.sum(column), F.lit(0))
