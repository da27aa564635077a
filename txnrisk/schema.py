"""Column names and schemas of the payment tables."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LEGIT = 0
FRAUD = 1

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"

# Row identifier, unique even across exact duplicates. Used as the key for random splits and samples.
ROW_KEY = "row_key"

# Identifies the batch in which a row was ingested.
INGESTION_TIMESTAMP = "ingestion_timestamp"

PCA_COLUMNS = tuple(f"v{number}" for number in range(1, 29))
NUMERIC_COLUMNS = ("time_sec", *PCA_COLUMNS, "amount")
PAYMENT_COLUMNS = (*NUMERIC_COLUMNS, "class_label")

# Header names in the landed CSV files, in the same order as PAYMENT_COLUMNS.
CSV_HEADER = ("Time", *(name.upper() for name in PCA_COLUMNS), "Amount", "Class")

# Model inputs, in feature vector order.
ENGINEERED_FEATURES = (
    "amount_log",
    "hour_of_day",
    "is_night",
    "is_small_amount",
    "is_large_amount",
)
MODEL_FEATURES = (*PCA_COLUMNS, *ENGINEERED_FEATURES)

# Silver columns, in storage order. If present in the source, txn_id is prepended and
# row_key is appended.
SILVER_COLUMNS = (
    "time_sec",
    "hour_of_day",
    "day_number",
    "is_night",
    "amount",
    "amount_log",
    "is_small_amount",
    "is_large_amount",
    *PCA_COLUMNS,
    "class_weight",
    "class_label",
)

_TXN_ID_FIELD = StructField("txn_id", LongType(), nullable=False)
_LABEL_FIELD = StructField("class_label", IntegerType())
_NUMERIC_FIELDS = [StructField(name, DoubleType()) for name in NUMERIC_COLUMNS]


def _timestamp_field(name: str) -> StructField:
    return StructField(name, TimestampType(), nullable=False)


PAYMENT_SCHEMA = StructType(
    [
        _TXN_ID_FIELD,
        *_NUMERIC_FIELDS,
        _LABEL_FIELD,
        _timestamp_field(INGESTION_TIMESTAMP),
    ]
)

DELIVERY_SCHEMA = StructType(
    [_TXN_ID_FIELD, *_NUMERIC_FIELDS, _timestamp_field("received_at")]
)

REPORT_SCHEMA = StructType(
    [
        StructField("report_id", LongType(), nullable=False),
        StructField("txn_id", LongType()),
        _LABEL_FIELD,
        _timestamp_field("reported_at"),
    ]
)

SCORE_SCHEMA = StructType(
    [
        _TXN_ID_FIELD,
        StructField("model_name", StringType(), nullable=False),
        StructField("time_sec", DoubleType()),
        StructField("amount", DoubleType()),
        _LABEL_FIELD,
        StructField("score", DoubleType()),
        _timestamp_field("scored_at"),
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), nullable=False),
        StructField("line_no", LongType(), nullable=False),
        StructField("line_text", StringType(), nullable=False),
    ]
)
