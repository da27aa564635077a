"""Per-row surrogate keys for deterministic random sampling.

Payments have no unique id, and exact duplicates must still be sampled independently. The sources
therefore derive a ``row_key`` at no extra cost from each row's position in its source file, and
Bronze and Silver preserve it. For any other table, this module derives one from row content alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.cluster import materialize, get_task_count
from txnrisk.schema import ROW_KEY

# Maximum number of duplicates of one row that a task explodes at a time.
_COPIES_PER_CHUNK = 10_000


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``row_key`` if missing, by hashing each row with its index among its duplicates.

    The result is independent of row order and partitioning. It costs one shuffle, before which
    duplicates are aggregated to a count.
    """
    if ROW_KEY in df.columns:
        return df

    def explode_range(start: Column, stop: Column, step: int = 1) -> Column:
        return F.explode(F.sequence(start, stop, F.lit(step)))

    copy_count = F.col("_copies")
    chunk_start = F.col("_first")
    row_counts = materialize(df.groupBy(df.columns).agg(F.count("*").alias("_copies")))
    chunks = row_counts.withColumn(
        "_first", explode_range(F.lit(1), copy_count, _COPIES_PER_CHUNK)
    )
    is_skewed = copy_count > _COPIES_PER_CHUNK
    chunks = chunks.filter(~is_skewed).union(
        chunks.filter(is_skewed).repartition(get_task_count(df.sparkSession))
    )
    numbered = chunks.withColumn(
        "_copy",
        explode_range(
            chunk_start, F.least(chunk_start + _COPIES_PER_CHUNK - 1, copy_count)
        ),
    )
    # xxhash64 skips nulls, so add flags to distinguish rows with nulls in different columns.
    null_flags = (F.isnull(name) for name in df.columns)
    return numbered.select(
        *df.columns, F.xxhash64("_copy", *df.columns, *null_flags).alias(ROW_KEY)
    )
