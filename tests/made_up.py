"""Factories for synthetic test data: payments, fraud reports, scores and CSV files."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk import schema
from txnrisk.schema import PCA_COLUMNS, CSV_HEADER, RANDOM_FOREST

HOUR = 3600
DAY = 24 * HOUR

HEADER = ",".join(f'"{name}"' for name in CSV_HEADER)

TABLE_SCHEMAS = {
    "card_transactions": schema.PAYMENT_SCHEMA,
    "new_transactions": schema.DELIVERY_SCHEMA,
    "fraud_reports": schema.REPORT_SCHEMA,
    "score_log": schema.SCORE_SCHEMA,
    "txn_csv_lines": schema.LINE_SCHEMA,
}

# PCA components that ``make_separable_payments`` shifts for fraud rows.
PREDICTIVE_COMPONENTS = ("v4", "v14")


def timestamp_at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after the start of the test period."""
    return datetime(2024, 3, 4, tzinfo=UTC) + timedelta(seconds=seconds)


def _make_base_row(txn_id: int, time_sec: float | None, amount: float | None) -> dict:
    rng = random.Random(txn_id)
    components = {name: round(rng.gauss(0, 1), 3) for name in PCA_COLUMNS}
    return {"txn_id": txn_id, "time_sec": time_sec, **components, "amount": amount}


def payment(
    txn_id, time_sec=0.0, amount=20.0, class_label=0, loaded=0, **components
) -> dict:
    """Build a payment history row. PCA components are seeded by ``txn_id`` unless overridden."""
    extra_fields = {
        "class_label": class_label,
        "ingestion_timestamp": timestamp_at(loaded),
    }
    return _make_base_row(txn_id, time_sec, amount) | extra_fields | components


def make_delivery(
    txn_id, received=0, time_sec=2.0 * DAY, amount=20.0, **components
) -> dict:
    """Build a row for the live transaction feed."""
    return (
        _make_base_row(txn_id, time_sec, amount)
        | {"received_at": timestamp_at(received)}
        | components
    )


def make_fraud_report(report_id, txn_id, class_label=1, reported=0) -> dict:
    """Build a fraud report row."""
    values = (report_id, txn_id, class_label, timestamp_at(reported))
    return dict(zip(schema.REPORT_SCHEMA.names, values, strict=True))


def make_score_log_row(
    txn_id,
    score,
    class_label,
    model_name=RANDOM_FOREST,
    scored=0,
    time_sec=0.0,
    amount=20.0,
) -> dict:
    """Build a score log row."""
    values = (
        txn_id,
        model_name,
        time_sec,
        amount,
        class_label,
        score,
        timestamp_at(scored),
    )
    return dict(zip(schema.SCORE_SCHEMA.names, values, strict=True))


def make_csv_line(time="0", amount="20.5", label="0", v1="0.25") -> str:
    """Build one data line of a landing zone CSV file."""
    return ",".join(
        map(str, (time, v1, *["-1.5"] * (len(PCA_COLUMNS) - 1), amount, label))
    )


def make_csv_text(payments: Iterable[Mapping]) -> str:
    """Serialize payments as well-formed CSV text with a header."""
    lines = (
        ",".join(
            "" if row[name] is None else repr(row[name])
            for name in schema.PAYMENT_COLUMNS
        )
        for row in payments
    )
    return "\n".join([HEADER, *lines, ""])


def make_raw_line_rows(
    lines_by_file: Mapping[str, Sequence[str]], first_line_no: int = 1
) -> list[dict]:
    """Build one ``txn_csv_lines`` row for each line of the given files."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=first_line_no)
    ]


def make_separable_payments(
    num_rows: int = 1500, fraud_interval: int = 25
) -> list[dict]:
    """Generate two days of payments in which only ``PREDICTIVE_COMPONENTS`` predict fraud."""
    rng, rows = random.Random(7), []
    for txn_id in range(num_rows):
        label = int(txn_id % fraud_interval == 0)
        amount = round(rng.lognormvariate(3, 2), 2)
        row = payment(txn_id, float(rng.randrange(2 * DAY)), amount, label)
        rows.append(
            row | {name: row[name] + 2.5 * label for name in PREDICTIVE_COMPONENTS}
        )
    return rows


def create_arrow_table(rows: Iterable[Mapping], table_schema: StructType) -> pa.Table:
    """Create an Arrow table from rows and a Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping], table_schema=schema.PAYMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows, using the payment schema by default."""
    return spark.createDataFrame(create_arrow_table(rows, table_schema), table_schema)


def create_parquet_df(
    spark: SparkSession,
    table_dir: Path,
    rows: Sequence[Mapping],
    table_schema=schema.PAYMENT_SCHEMA,
) -> DataFrame:
    """Write rows to two Parquet files with small row groups and read them back as a DataFrame."""
    table_dir.mkdir(parents=True, exist_ok=True)
    for i in range(2):
        part = create_arrow_table(rows[i::2], table_schema)
        pq.write_table(part, table_dir / f"part-{i}.parquet", row_group_size=200)
    return spark.read.schema(table_schema).parquet(str(table_dir))


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    for name, table_schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), table_schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)
