"""Fraud rates by equal-frequency amount tile, exact or approximate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.cluster import coalesce_scan
from txnrisk.functions.features import is_fraud
from txnrisk.functions.measures import fraud_rate_pct, integer_divide
from txnrisk.operators.ordering import running_totals
from txnrisk.sources.small import collect_small, create_small_df

# Maximum rank error of an approximate tile boundary, as a fraction of the row count.
EDGE_RANK_ERROR = 0.0004


def _tile_end(tile: Column, num_tiles: int) -> Column:
    """Return the cumulative row count through ``tile``. Remainder rows go to the first tiles."""
    total = F.col("total_rows")
    return tile * integer_divide(total, F.lit(num_tiles)) + F.least(
        tile, total % num_tiles
    )


def _tile_for_position(position: Column, num_tiles: int) -> Column:
    """Return the tile for a row position. Both are 1-based."""
    total = F.col("total_rows")
    rows_before = position - 1
    base_size = integer_divide(total, F.lit(num_tiles))
    remainder = total % num_tiles
    large_tile_index = integer_divide(rows_before, base_size + 1)
    small_tile_index = integer_divide(rows_before - remainder, base_size)
    return (F.greatest(large_tile_index, small_tile_index) + 1).cast("int")


def amount_tiles(
    payments: DataFrame, num_tiles: int = 10, payment_key: Column | None = None
) -> DataFrame:
    """Return volume, fraud rate and amount stats per ``NTILE`` over amount, then ``payment_key``.

    ``payment_key`` (txn_id by default) must be numeric and equal only for duplicates of a payment.
    Null amounts are excluded.

    The payments are scanned twice and never sorted. Each amount occupies a run of consecutive
    positions, derived from the running count. Only runs that cross a tile boundary (fewer than
    ``num_tiles``) are broken down by payment to assign their frauds to the correct tile.
    """
    key = F.col("txn_id") if payment_key is None else payment_key
    amounts = payments.select("amount", "class_label", key.alias("key")).dropna(
        subset="amount"
    )
    counts = {"rows": F.count("*"), "frauds": F.count_if(is_fraud())}
    start = F.col("start")
    end = F.col("start") + F.col("rows")
    rows_before = F.col("running_rows") - F.col("rows")
    first_tile = _tile_for_position(start + 1, num_tiles)
    last_tile = _tile_for_position(end, num_tiles)
    run_columns = ("amount", "rows", "frauds", "start", "total_rows")

    by_amount = running_totals(amounts, "amount", counts).withColumn(
        "start", rows_before
    )
    by_amount = by_amount.select(*run_columns)
    runs = by_amount.filter(first_tile == last_tile)

    boundary_runs = collect_small(
        by_amount.filter(first_tile != last_tile), max_rows=num_tiles
    )
    if boundary_runs:
        boundary_rows = amounts.filter(
            F.col("amount").isin([run.amount for run in boundary_runs])
        )
        start_cases = (
            F.when(F.col("amount") == run.amount, run.start) for run in boundary_runs
        )
        run_start = F.coalesce(*start_cases)
        by_payment = running_totals(
            boundary_rows, "key", counts, group_by=["amount"]
        ).withColumns(
            {
                "start": run_start + rows_before,
                "total_rows": F.lit(boundary_runs[0].total_rows),
            }
        )
        runs = runs.unionByName(by_payment.select(*run_columns))

    tile, rows_in_tile = F.col("tile"), F.col("share")
    overlap = F.least(end, _tile_end(tile, num_tiles)) - F.greatest(
        start, _tile_end(tile - 1, num_tiles)
    )
    return (
        runs.withColumn("tile", F.explode(F.sequence(first_tile, last_tile)))
        .withColumn("share", overlap)
        .groupBy("tile")
        .agg(
            F.sum(rows_in_tile).alias("total_txns"),
            F.sum(F.least(rows_in_tile, F.col("frauds"))).alias("fraud_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            (F.sum(F.col("amount") * rows_in_tile) / F.sum(rows_in_tile)).alias(
                "avg_amount"
            ),
        )
        .select(
            *("tile", "total_txns", "fraud_count", fraud_rate_pct()),
            *("min_amount", "max_amount", "avg_amount"),
        )
        .orderBy("tile")
    )


def estimated_amount_tiles(payments: DataFrame, num_tiles: int = 10) -> DataFrame:
    """Return volume and fraud rate per tile, using approximate amount quantiles as boundaries.

    Takes two scans and shuffles only counts. Equal amounts fall in the same tile, so a tile can
    be empty. The counts are exact for the returned boundaries.
    """
    amounts = payments.select("amount", "class_label").dropna(subset="amount")
    probabilities = [tile / num_tiles for tile in range(1, num_tiles + 1)]
    quantiles = coalesce_scan(amounts).approxQuantile(
        "amount", probabilities, EDGE_RANK_ERROR
    )
    edges = list(enumerate(quantiles, start=1))

    tile_cases = (F.when(F.col("amount") <= edge, tile) for tile, edge in edges)
    tile_counts = amounts.groupBy(
        F.coalesce(*tile_cases, F.lit(num_tiles)).alias("tile")
    ).agg(F.count("*").alias("total_txns"), F.count_if(is_fraud()).alias("fraud_count"))
    return (
        create_small_df(payments.sparkSession, edges, "tile int, upper_edge double")
        .join(tile_counts, "tile", "left")
        .fillna(0, ["total_txns", "fraud_count"])
        .select("*", fraud_rate_pct())
    )
