"""Streaming ingestion of landed CSV files into Bronze."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.cluster import cached, run_concurrently
from txnrisk.functions.features import is_fraud
from txnrisk.operators import csv_checks
from txnrisk.plans.bronze import to_bronze_rows
from txnrisk.sources.lake import BRONZE, QUARANTINE, Lake
from txnrisk.sources.landing import LandedFiles
from txnrisk.streaming.runner import start
from txnrisk.streaming.sinks import append_to

LOADED_FILES = "bronze/loaded_files"


def start_bronze_ingest(
    lines: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each new file's valid lines to Bronze and quarantine the rejected lines.

    ``lines`` must stream complete files, either from ``scan_text`` or as already numbered lines.
    """
    to_landed_files = (
        LandedFiles.from_lines if "line_no" in lines.columns else LandedFiles.from_text
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        landed_files = to_landed_files(batch_df)
        with cached(csv_checks.validate_lines(landed_files)) as validated_df:
            outputs = {
                BRONZE: to_bronze_rows(validated_df),
                QUARANTINE: csv_checks.filter_rejected_lines(validated_df),
                LOADED_FILES: csv_checks.validate_files(landed_files).select(
                    "file_name", "accepted"
                ),
            }
            run_concurrently(
                lake.spark,
                lambda table: append_to(lake, table)(outputs[table], batch_id),
                outputs,
            )

    return start(lines, lake, BRONZE, load_batch, "append", trigger_interval)


def build_load_report(lake: Lake) -> DataFrame:
    """Report each landed file's acceptance status and its loaded, fraud and rejected counts."""
    loaded_counts = (
        lake.read(BRONZE)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("loaded_rows"),
            F.count_if(is_fraud()).alias("fraud_rows"),
        )
    )
    rejected_counts = (
        lake.read(QUARANTINE)
        .groupBy("file_name")
        .agg(F.count("*").alias("rejected_lines"))
    )
    return (
        lake.read(LOADED_FILES)
        .select("file_name", "accepted")
        .join(loaded_counts, "file_name", "left")
        .join(rejected_counts, "file_name", "left")
        .fillna(0)
    )
