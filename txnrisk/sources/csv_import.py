"""Read trusted CSV files for ad hoc analysis, skipping the per-line validation of a Bronze load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from txnrisk.operators.features import from_csv_names
from txnrisk.schema import CSV_HEADER, PAYMENT_COLUMNS, PAYMENT_SCHEMA

CSV_SCHEMA = StructType(
    [
        StructField(header_name, PAYMENT_SCHEMA[column].dataType)
        for header_name, column in zip(CSV_HEADER, PAYMENT_COLUMNS, strict=True)
    ]
)


def read_payment_csv(
    spark: SparkSession, path: str, *, infer_types: bool = False
) -> DataFrame:
    """Read payments from CSV files with a header, using the column names the operators expect.

    The job fails on the first mismatched header or malformed value. With ``infer_types``, the
    schema is instead inferred in an extra scan, so it can be validated with ``check_schema``.
    """
    reader = spark.read.option("header", True)
    if infer_types:
        return from_csv_names(reader.csv(path, inferSchema=True))
    return from_csv_names(
        reader.csv(path, CSV_SCHEMA, enforceSchema=False, mode="FAILFAST")
    )
