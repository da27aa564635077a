"""Ingest landed CSV files into Bronze: validate, parse, timestamp and reconcile row counts."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.cluster import setting
from txnrisk.operators import csv_checks
from txnrisk.schema import INGESTION_TIMESTAMP
from txnrisk.sources.lake import BRONZE, QUARANTINE, Lake, expect_row_count
from txnrisk.sources.landing import LandedFiles

log = logging.getLogger(__name__)


def to_bronze_rows(checked_lines: DataFrame) -> DataFrame:
    """Parse the valid lines into payments and add the ingestion timestamp."""
    return csv_checks.parse_valid_payments(checked_lines).withColumn(
        INGESTION_TIMESTAMP, F.current_timestamp()
    )


def load_bronze(lake: Lake, landed_files: LandedFiles) -> DataFrame:
    """Overwrite Bronze with the valid lines and the quarantine table with the invalid ones.

    Each line is validated once: a single job stages the files for both tables, which are then
    moved into place. Bronze is complete only if the combined row count read back from both tables
    matches the number of data lines in the source files.
    """
    data_line_count = (
        csv_checks.validate_files(landed_files).agg(F.sum("data_lines")).first()[0] or 0
    )
    checked_lines = csv_checks.validate_lines(landed_files)
    is_valid = F.col("reason").isNull()
    parsed_lines = csv_checks.parse_lines(checked_lines).withColumns(
        {
            INGESTION_TIMESTAMP: F.current_timestamp(),
            "line_text": F.when(~is_valid, F.col("line_text")),
            "is_good": is_valid,
        }
    )
    with lake.files.own_folder(beside=lake.path(BRONZE)) as staging_dir:
        # Keep a writer open for each table so tasks need not sort by the partition column.
        with setting(
            parsed_lines.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "3"
        ):
            parsed_lines.write.parquet(staging_dir, partitionBy="is_good")
        rejected_count = lake.adopt(
            QUARANTINE, f"{staging_dir}/is_good=false", checked_lines.schema
        ).count()
        check_row_count = expect_row_count(data_line_count - rejected_count)
        bronze = lake.adopt(
            BRONZE,
            f"{staging_dir}/is_good=true",
            to_bronze_rows(checked_lines).schema,
            check_row_count,
        )
    log.info(
        "loaded %d payments and quarantined %d lines",
        data_line_count - rejected_count,
        rejected_count,
    )
    return bronze
