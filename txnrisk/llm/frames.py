"""DataFrame helpers for adding result columns to documents while preserving their other columns."""

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import SLICE_BYTES, iter_row_slices


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id."""
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text")
    )
    return texts.filter(F.col("doc_id").isNotNull())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_doc_results(
    docs: DataFrame, results: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` on ``doc_id`` and add the fields of ``build_struct(row)`` as columns.

    ``results`` must have at most one row per id. ``row`` is that row as a struct, or null for an
    unmatched document.
    """
    join_key = temp_column_name()
    result_col = temp_column_name()
    packed = results.select(
        F.col("doc_id").alias(join_key), F.struct("*").alias(result_col)
    )
    joined = docs.join(packed, F.col("doc_id") == F.col(join_key), "left")
    return with_struct_fields(joined, build_struct(F.col(result_col))).drop(
        join_key, result_col
    )


def apply_in_slices(
    func: Callable[..., pa.Array],
    result_type: str,
    *columns: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF in row slices of about ``slice_bytes`` of the first column."""

    def process_batch(batch: pa.StructArray) -> Iterator[pa.Array]:
        arrays = batch.flatten()
        for rows in iter_row_slices(arrays[0], slice_bytes):
            yield func(*(array[rows] for array in arrays))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from chain.from_iterable(map(process_batch, batches))
        release_memory()

    return F.arrow_udf(apply, result_type)(F.struct(*columns))


def release_memory() -> None:
    """Release a task's freed memory to the OS, since reused workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
