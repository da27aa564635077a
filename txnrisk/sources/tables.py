"""Readers for the five input tables, each a ``<name>.parquet`` file or directory in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.functions.draws import hash_row_position
from txnrisk.schema import (
    DELIVERY_SCHEMA,
    LINE_SCHEMA,
    PAYMENT_SCHEMA,
    REPORT_SCHEMA,
    ROW_KEY,
    SCORE_SCHEMA,
)
from txnrisk.sources.files import HadoopFileSystem


def read_payments_with_row_key(spark: SparkSession, path: str) -> DataFrame:
    """Read payments from Parquet, adding a ``row_key`` hashed from each row's stored position."""
    position_hash = hash_row_position(HadoopFileSystem(spark, path).uri(path))
    return (
        spark.read.schema(PAYMENT_SCHEMA)
        .parquet(path)
        .withColumn(ROW_KEY, position_hash)
    )


def read_payments(
    spark: SparkSession, data_dir: str, *, as_stored: bool = False
) -> DataFrame:
    """Read the labelled payment history.

    With ``as_stored``, use the files' own schema instead of the expected one, as required for
    data profiling.
    """
    reader = spark.read if as_stored else spark.read.schema(PAYMENT_SCHEMA)
    return reader.parquet(f"{data_dir}/card_transactions.parquet")


def read_keyed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment history with a ``row_key`` so it can be split without a shuffle."""
    return read_payments_with_row_key(spark, f"{data_dir}/card_transactions.parquet")


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled live feed, where a payment's latest delivery supersedes earlier ones."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(
        f"{data_dir}/new_transactions.parquet"
    )


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chargeback and investigation reports, which provide delayed labels for payments."""
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{data_dir}/fraud_reports.parquet")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fraud probabilities logged by the production models."""
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{data_dir}/score_log.parquet")


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed CSV files archived as one row per line."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/txn_csv_lines.parquet")
