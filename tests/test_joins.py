"""Tests that broadcast and salted lookup joins return the same rows."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, get_physical_plan, table_to_rows
from txnrisk.operators.joins import estimate_size_bytes, join_lookup
from txnrisk.sources.small import create_small_df

ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with hot key 7 in a third of its rows and some null keys."""
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 10 != 1, F.col("id") % 2000
    )
    return spark.range(ROWS, numPartitions=24).withColumn("key", join_key)


@pytest.fixture
def lookup(spark):
    return spark.range(1, 3000, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_broadcast_and_salted_joins_match_plain_join(
    skewed, lookup, how, broadcast_bytes
):
    joined_df = join_lookup(skewed, lookup, "key", how, broadcast_bytes)
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (
        broadcast_bytes > 0
    )
    assert_same_rows(
        table_to_rows(joined_df), table_to_rows(skewed.join(lookup, "key", how))
    )


def test_salting_handles_struct_keys_with_different_integer_types_and_nullability(
    spark, skewed
):
    df = skewed.select(
        F.struct(F.coalesce("key", F.lit(0)).alias("number")).alias("key")
    )
    lookup_df = create_small_df(spark, [(7,)], "number int").select(
        F.struct("number").alias("key")
    )
    assert join_lookup(df, lookup_df, "key", broadcast_bytes=0).count() == (
        skewed.where("key = 7").count()
    )


def test_salting_distributes_hot_key_across_partitions(skewed, lookup, configure):
    configure("spark.sql.adaptive.enabled", False)
    joined_df = join_lookup(skewed, lookup, "key", broadcast_bytes=0)
    hot_key_pdf = (
        joined_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .query("key == 7")
    )
    assert hot_key_pdf.task.value_counts().max() < len(hot_key_pdf) / 3


def test_size_estimate_includes_rare_long_strings(spark):
    text_col = F.when(F.col("id") == 999, F.repeat(F.lit("x"), 10**6))
    assert estimate_size_bytes(spark.range(1000).withColumn("text", text_col)) > 10**6
