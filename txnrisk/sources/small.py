"""Helpers for moving small tables between Python and Spark."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

MAX_SMALL_ROWS = 10_000


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def fill_missing_keys(df: DataFrame, key_col: str, keys: Sequence[str]) -> DataFrame:
    """Return a row for each of ``keys``, null-filled if missing. Expects unique keys in ``df``."""
    keys_df = create_small_df(
        df.sparkSession, [(key,) for key in keys], f"{key_col} string"
    )
    return keys_df.join(df, key_col, "left")


def collect_small(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> list[Row]:
    """Collect a summary table, raising instead of truncating if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"expected a summary table, but it has more than {max_rows} rows"
        )
    return rows
