"""Tests that streaming jobs process each row exactly once, even after a worst-case crash."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tests.comparison import table_to_rows
from tests.failures import breaking_off
from tests.made_up import (
    DAY,
    HEADER,
    create_arrow_table,
    timestamp_at,
    make_csv_line,
    make_delivery,
    make_fraud_report,
)
from tests.odd_tables import (
    make_edge_case_deliveries,
    make_edge_case_payments,
    make_edge_case_reports,
    make_edge_case_scores,
)
from txnrisk import Lake
from txnrisk.schema import DELIVERY_SCHEMA, PAYMENT_SCHEMA, REPORT_SCHEMA, SCORE_SCHEMA
from txnrisk.sources.lake import BRONZE, QUARANTINE
from txnrisk.sources.landing import scan_text
from txnrisk.streaming import bronze, labels, silver

PAYMENTS = (make_edge_case_payments(), PAYMENT_SCHEMA)
DELIVERIES = (make_edge_case_deliveries(), DELIVERY_SCHEMA)
REPORTS = (make_edge_case_reports(), REPORT_SCHEMA)
SCORES = (make_edge_case_scores(), SCORE_SCHEMA)


@pytest.fixture
def run_with_crash(spark, tmp_path) -> Callable:
    """Run a job on two batches, crash between the second's write and commit, then restart."""

    def run(
        start_job: Callable, table: str, inputs: list[tuple[list[dict], StructType]]
    ) -> None:
        def stage_batch(batch_id: int) -> list[DataFrame]:
            streams = []
            for input_index, (rows, schema) in enumerate(inputs):
                input_dir = tmp_path / f"input-{input_index}"
                input_dir.mkdir(exist_ok=True)
                pq.write_table(
                    create_arrow_table(rows[batch_id::2], schema),
                    input_dir / f"{batch_id}.parquet",
                )
                streams.append(spark.readStream.schema(schema).parquet(str(input_dir)))
            return streams

        start_job(*stage_batch(0)).awaitTermination()
        streams = stage_batch(1)
        with breaking_off(
            Lake,
            "publish write_partitions",
            lambda target, *_: target == table,
            after=True,
        ):
            start_job(*streams).awaitTermination()
        start_job(*streams).awaitTermination()

    return run


def test_live_silver_limits_write_amplification(spark, lake, tmp_path):
    landing_dir, latest_amounts, file_row_counts = tmp_path / "landing", {}, {}
    landing_dir.mkdir()
    stream_df = spark.readStream.schema(DELIVERY_SCHEMA).parquet(str(landing_dir))
    rows_written = []
    for batch_id in range(10):
        corrected_ids, new_ids = range(0, 100 * batch_id, 100), range(
            100 * batch_id, 100 * batch_id + 100 - batch_id
        )
        rows = [
            make_delivery(txn_id, received=batch_id, amount=batch_id)
            for txn_id in (*corrected_ids, *new_ids)
        ]
        latest_amounts |= {row["txn_id"]: batch_id for row in rows}
        pq.write_table(
            create_arrow_table(rows, DELIVERY_SCHEMA),
            landing_dir / f"{batch_id}.parquet",
        )
        silver.start_live_silver(stream_df, lake, compact_every=3).awaitTermination()
        new_files = (
            set(Path(lake.root).rglob("part-*.parquet")) - file_row_counts.keys()
        )
        file_row_counts |= {file: pq.read_metadata(file).num_rows for file in new_files}
        rows_written.append(sum(file_row_counts[file] for file in new_files))

    assert rows_written.count(100) == 8 and sum(rows_written) < 2 * 1000
    live_df = silver.read_live_silver(lake).select("txn_id", "amount")
    assert sorted(table_to_rows(live_df)) == sorted(latest_amounts.items())


def test_report_matching_prunes_irrelevant_date_partitions(spark, lake, tmp_path):
    def run_batch(batch_id: int, deliveries: list[dict], reports: list[dict]) -> None:
        streams = []
        inputs = [(deliveries, DELIVERY_SCHEMA), (reports, REPORT_SCHEMA)]
        for input_index, (rows, schema) in enumerate(inputs):
            input_dir = tmp_path / f"input-{input_index}"
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                create_arrow_table(rows, schema), input_dir / f"{batch_id}.parquet"
            )
            streams.append(spark.readStream.schema(schema).parquet(str(input_dir)))
        labels.start_report_match(*streams, lake).awaitTermination()

    run_batch(0, [make_delivery(day, received=day * DAY) for day in (0, 50, 100)], [])
    # Corrupt the middle date partition so that the job fails if it reads it.
    (unrelated_file,) = Path(lake.path(labels.DELIVERY_LOG)).glob(
        f"date={timestamp_at(50 * DAY).date()}/*/part-*"
    )
    unrelated_file.write_bytes(b"not Parquet")
    run_batch(
        1,
        [],
        [make_fraud_report(day, day, reported=(day + 30) * DAY) for day in (0, 100)],
    )
    assert sorted(table_to_rows(lake.read(labels.REPORT_MATCHES).select("txn_id"))) == [
        (0,),
        (100,),
    ]


def test_each_csv_file_is_ingested_exactly_once(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest() -> None:
        lines_df = scan_text(spark.readStream, str(landing_dir))
        bronze.start_bronze_ingest(lines_df, lake).awaitTermination()

    # The malformed line and the headerless file are synthetic test cases.
    (landing_dir / "a.csv").write_text(
        "\n".join([HEADER, make_csv_line(1), "oops", make_csv_line(2, label="1")])
    )
    ingest()
    (landing_dir / "b.csv").write_text(
        "\n".join([HEADER, make_csv_line(3), make_csv_line(3)])
    )
    (landing_dir / "c.csv").write_text(make_csv_line(4))
    with breaking_off(
        Lake, "write_partitions", lambda table, *_: table == BRONZE, after=True
    ):
        ingest()
    ingest()

    assert sorted(table_to_rows(lake.read(BRONZE).select("time_sec"))) == [
        (1,),
        (2,),
        (3,),
        (3,),
    ]
    assert sorted(table_to_rows(lake.read(QUARANTINE).select("line_no"))) == [
        (1,),
        (3,),
    ]
    report_df = bronze.build_load_report(lake).orderBy("file_name").drop("file_name")
    assert table_to_rows(report_df) == [
        (True, 2, 1, 1),
        (True, 2, 0, 0),
        (False, 0, 0, 1),
    ]
