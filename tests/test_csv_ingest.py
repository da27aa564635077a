"""Tests for CSV ingestion, using files on disk and synthetic malformed lines."""

import gzip
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, table_to_rows
from tests.made_up import (
    HEADER,
    make_csv_line,
    make_csv_text,
    create_df,
    make_raw_line_rows,
)
from tests.odd_tables import make_edge_case_payments
from txnrisk.cluster import setting
from txnrisk.operators import csv_checks, csv_lenient
from txnrisk.operators.profiling import check_schema
from txnrisk.plans.bronze import load_bronze
from txnrisk.schema import LINE_SCHEMA, PAYMENT_COLUMNS, PAYMENT_SCHEMA
from txnrisk.sources.csv_import import read_payment_csv
from txnrisk.sources.lake import BRONZE, QUARANTINE, VerificationError
from txnrisk.sources.landing import LandedFiles


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


def get_expected_line_error(line: str) -> str | None:
    *numeric_fields, label = fields = [field.strip(' "') for field in line.split(",")]
    if len(fields) != 31:
        return "field_count"
    for text in filter(None, numeric_fields):
        decimal_match = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
        )
        if not decimal_match or math.isinf(float(text)):
            return "bad_number"
    return None if label in ("", "0", "1") else "bad_label"


def test_fuzzed_line_validation_and_parsing_match_python_reference(spark):
    rng = random.Random(0)

    def make_fuzzed_value() -> str:
        return "".join(rng.choices('0011999..eE+- "d,', k=rng.randrange(7)))

    fields = rng.choices(["time", "amount", "label"], k=4000)
    lines = [make_csv_line(**{field: make_fuzzed_value()}) for field in fields]
    lines_df = create_df(
        spark, make_raw_line_rows({"a.csv": [HEADER, *lines]}), LINE_SCHEMA
    )
    validated_df = csv_checks.validate_lines(LandedFiles.from_lines(lines_df))

    expected = [(line, get_expected_line_error(line)) for line in lines]
    assert {reason for _, reason in expected} == {
        None,
        "field_count",
        "bad_number",
        "bad_label",
    }
    assert_same_rows(
        table_to_rows(validated_df.select("line_text", "reason")), expected
    )

    valid_rows = [
        [f.strip(' "') for f in line.split(",")]
        for line, reason in expected
        if not reason
    ]
    assert_same_rows(
        table_to_rows(
            csv_checks.parse_valid_payments(validated_df).select("time_sec", "amount")
        ),
        [
            tuple(float(text) if text else None for text in (row[0], row[-2]))
            for row in valid_rows
        ],
    )


def test_plain_compressed_and_windows_files_round_trip(spark, lake, landing):
    payments = [row for row in make_edge_case_payments() if row["class_label"] != 2]
    (landing / "plain.csv").write_text(make_csv_text(payments[0::3]))
    (landing / "packed.csv.gz").write_bytes(
        gzip.compress(make_csv_text(payments[1::3]).encode())
    )
    (landing / "windows.csv").write_text(
        make_csv_text(payments[2::3]), "utf-8-sig", newline="\r\n"
    )

    for _ in range(2):
        bronze_df = load_bronze(lake, LandedFiles.from_path(spark, str(landing)))

    expected = table_to_rows(create_df(spark, payments).select(*PAYMENT_COLUMNS))
    assert_same_rows(table_to_rows(bronze_df.select(*PAYMENT_COLUMNS)), expected)
    assert bronze_df.filter(F.col("ingestion_timestamp").isNull()).isEmpty()
    assert lake.read(QUARANTINE).isEmpty()
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_line_numbers_are_preserved_across_input_splits(
    spark, lake, landing, configure
):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    bad_lines = {
        2: "",
        3: "oops",
        150: make_csv_line(amount="N/A"),
        400: make_csv_line(label="2"),
    }
    lines = [
        HEADER,
        *(
            bad_lines.get(line_no, make_csv_line(time=line_no))
            for line_no in range(2, 401)
        ),
    ]
    (landing / "large.csv").write_text("\n".join(lines))
    (landing / "headless.csv").write_text(make_csv_line())

    bronze_df = load_bronze(lake, LandedFiles.from_path(spark, str(landing)))

    basename = F.substring_index("file_name", "/", -1)
    assert sorted(
        table_to_rows(lake.read(QUARANTINE).select(basename, "line_no", "reason"))
    ) == [
        ("headless.csv", 1, "bad_header"),
        ("large.csv", 3, "field_count"),
        ("large.csv", 150, "bad_number"),
        ("large.csv", 400, "bad_label"),
    ]
    times = sorted(time for (time,) in table_to_rows(bronze_df.select("time_sec")))
    assert times == [line_no for line_no in range(2, 401) if line_no not in bad_lines]


def test_reads_files_when_session_overrides_spark_core_config(spark, landing, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.example.option", "kept")
    with setting(session, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"):
        session.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))
    (landing / "one.csv").write_text("first\nsecond\n")

    lines_df = LandedFiles.from_path(session, str(landing)).lines
    assert dict(lines_df.select("line_no", "line_text").collect()) == {
        1: "first",
        2: "second",
    }
    assert lines_df.sparkSession.conf.get("fs.example.option") == "kept"


def test_bronze_is_not_marked_complete_on_line_count_mismatch(spark, lake):
    lines_df = create_df(
        spark,
        make_raw_line_rows({"a.csv": [HEADER, make_csv_line(), make_csv_line()]}),
        LINE_SCHEMA,
    )
    truncated_files = LandedFiles(
        lines_df.filter("line_no < 3"), LandedFiles.from_lines(lines_df).files
    )
    with pytest.raises(VerificationError):
        load_bronze(lake, truncated_files)
    assert not lake.is_complete(BRONZE)


def test_read_payment_csv_supports_explicit_and_inferred_schemas(spark, landing):
    (landing / "a.csv").write_text(
        "\n".join([HEADER, make_csv_line("1e+05", "3", '"1"')])
    )
    payments_df = read_payment_csv(spark, str(landing))
    assert tuple(payments_df.columns) == PAYMENT_COLUMNS
    assert table_to_rows(payments_df.select("time_sec", "amount", "class_label")) == [
        (100000.0, 3.0, 1)
    ]

    checks_df = check_schema(
        read_payment_csv(spark, str(landing), infer_types=True), PAYMENT_SCHEMA
    )
    assert dict(
        table_to_rows(checks_df.filter("NOT passed").select("column_name", "problem"))
    ) == {
        "txn_id": "missing",
        "amount": "wrong_type",
        "ingestion_timestamp": "missing",
    }


def test_read_payment_csv_rejects_swapped_columns(spark, landing):
    swapped_header = HEADER.replace('"V1","V2"', '"V2","V1"')
    (landing / "a.csv").write_text("\n".join([swapped_header, make_csv_line()]))
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_payment_csv(spark, str(landing)).collect()


def test_lenient_reader_maps_columns_by_file_header(spark):
    header = 'note, AMOUNT ,"Time",amount,v1'
    lines = [header, '"a,b"," 2.5 ",1e3,9,', '"a"b",x, "7"', "  ", ",4,,,,6"]
    lines_df = create_df(spark, make_raw_line_rows({"a.csv": lines}), LINE_SCHEMA)
    parsed_df = csv_lenient.read_by_header(LandedFiles.from_lines(lines_df))
    expected = [(4, 1000, 2.5, None), (4, None, None, None), (4, None, 4, None)]
    assert set(
        table_to_rows(parsed_df.select("text_columns", "time_sec", "amount", "v1"))
    ) == set(expected)
