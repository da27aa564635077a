"""Join a large, possibly skewed table to a lookup table with one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from txnrisk.cluster import coalesce_scan, materialize, get_task_count

BROADCAST_THRESHOLD_BYTES = 64 * 2**20

# Keys with at least this fraction of the rows are salted. At most 1 / fraction keys can qualify.
_HOT_KEY_FRACTION = 0.002
_MAX_SALTS = 4096
_BYTES_PER_FIELD = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size from a full scan, erring on the high side."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, NumericType | TimestampType):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join ``df`` to a lookup table; ``how`` is inner, left, left_semi or left_anti.

    The lookup is materialized and its size estimated. A small lookup is broadcast to avoid
    shuffling ``df``. Otherwise both sides are shuffled, with the hot keys of ``df`` salted.
    """
    lookup = materialize(lookup)
    if estimate_size_bytes(lookup) <= broadcast_bytes:
        return df.join(F.broadcast(lookup), join_key, how)
    return _salted_join(df, lookup, join_key, how)


def _salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating their lookup rows for every salt.

    The salt is derived from the input partition ID, because the rows of a hot key may be exact
    duplicates that no column distinguishes. Every salt matches the same lookup row.
    """
    key_hash = F.xxhash64(F.col(join_key).cast(dict(df.dtypes)[join_key]))
    key_hashes = coalesce_scan(df.select(key_hash.alias("key")))
    is_hot_key = key_hash.isin(
        key_hashes.freqItems(["key"], _HOT_KEY_FRACTION).first()[0]
    )
    salt_count = F.when(
        is_hot_key, min(4 * get_task_count(df.sparkSession), _MAX_SALTS)
    ).otherwise(1)

    salted_df = df.withColumn("_salt", F.spark_partition_id() % salt_count)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(salted_lookup.hint("merge"), [join_key, "_salt"], how).drop(
        "_salt"
    )
