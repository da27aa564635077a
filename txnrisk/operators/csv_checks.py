"""Validate and parse landed CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions import csv_fields
from txnrisk.operators.joins import join_lookup
from txnrisk.schema import CSV_HEADER, NUMERIC_COLUMNS, PAYMENT_COLUMNS, ROW_KEY
from txnrisk.sources.landing import LandedFiles


def validate_files(landed: LandedFiles) -> DataFrame:
    """Validate each file's header and count the lines that must be loaded or rejected."""
    is_valid_header = csv_fields.is_expected_header(F.col("header_text"))
    return landed.files.select(
        "file_name",
        "header_no",
        is_valid_header.alias("accepted"),
        (F.col("filled_lines") - is_valid_header.cast("int")).alias("data_lines"),
    )


def _non_empty_lines(landed: LandedFiles) -> DataFrame:
    return landed.lines.filter(F.col("line_text") != "")


def validate_lines(landed: LandedFiles) -> DataFrame:
    """Return each line with its rejection reason, skipping empty lines and valid headers.

    The reason is null for a valid line. All lines of a file with an invalid header are rejected,
    since their fields cannot be mapped to columns.
    """
    line = F.col("line_text")
    accepted = F.col("accepted")
    reason = F.when(accepted, csv_fields.get_line_error(line)).otherwise("bad_header")
    # The lookup only needs the files that do not have a valid header on line 1.
    irregular_files = (
        validate_files(landed)
        .filter(~accepted | (F.col("header_no") != 1))
        .drop("data_lines")
    )
    return (
        join_lookup(_non_empty_lines(landed), irregular_files, "file_name", "left")
        .fillna({"accepted": True, "header_no": 1})
        .filter(~accepted | (F.col("line_no") > F.col("header_no")))
        .select("file_name", "line_no", reason.alias("reason"), "line_text")
    )


def filter_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation and should be quarantined."""
    return validated.filter(F.col("reason").isNotNull())


def parse_lines(validated: DataFrame) -> DataFrame:
    """Add ``row_key`` and the payment columns. Payment columns are null for rejected lines."""
    values = F.when(
        F.col("reason").isNull(), csv_fields.parse_line_values(F.col("line_text"))
    )
    return validated.withColumn("values", values).select(
        *validated.columns,
        *(
            F.col("values")[index].alias(name)
            for index, name in enumerate(NUMERIC_COLUMNS)
        ),
        F.col("values")[len(NUMERIC_COLUMNS)].cast("int").alias("class_label"),
        F.xxhash64("file_name", "line_no").alias(ROW_KEY),
    )


def parse_valid_payments(validated: DataFrame) -> DataFrame:
    """Parse valid lines into typed payments, each with its source file name and ``row_key``."""
    parsed = parse_lines(
        validated.filter(F.col("reason").isNull()).withColumn("reason", F.lit(None))
    )
    return parsed.select(*PAYMENT_COLUMNS, "file_name", ROW_KEY)


def compare_headers(landed: LandedFiles) -> DataFrame:
    """Compare each file's header with the expected column names by position."""
    name_pairs = F.arrays_zip(
        F.lit(list(CSV_HEADER)).alias("expected"),
        csv_fields.parse_header(F.col("header_text")).alias("found"),
    )
    expected = F.col("names.expected")
    found = F.col("names.found")
    is_match = csv_fields.ascii_lower(expected).eqNullSafe(
        csv_fields.ascii_lower(found)
    )
    return landed.files.select(
        "file_name", F.posexplode(name_pairs).alias("place", "names")
    ).select(
        "file_name",
        (F.col("place") + 1).alias("field_no"),
        expected.alias("expected_name"),
        found.alias("found_name"),
        is_match.alias("is_match"),
    )


def infer_types(landed: LandedFiles) -> DataFrame:
    """Infer the narrowest type (integer, double or string) for each column of each file.

    The first line is always treated as the header. Lines with a different field count are
    ignored, because their values cannot be mapped to columns.
    """
    headers = landed.files.withColumn(
        "names", csv_fields.parse_header(F.col("header_text"))
    )
    column_counts = headers.select(
        "file_name", "header_no", F.size("names").alias("width")
    )
    fields = csv_fields.split_raw_fields(F.col("line_text"))
    field = F.col("field")
    column_stats = (
        join_lookup(_non_empty_lines(landed), column_counts, "file_name")
        .filter(
            (F.col("line_no") > F.col("header_no")) & (F.size(fields) == F.col("width"))
        )
        .select("file_name", F.posexplode(fields).alias("place", "field"))
        .withColumn("field", csv_fields.strip_field(field))
        .groupBy("file_name", "place")
        .agg(
            F.count_if(field != "").alias("value_count"),
            F.count_if(field == "").alias("null_count"),
            F.count_if(csv_fields.is_integer(field)).alias("integers"),
            F.count_if(csv_fields.is_number(field)).alias("numbers"),
        )
    )
    value_count = F.col("value_count")
    inferred_type = (
        F.when(value_count == 0, "string")
        .when(value_count == F.col("integers"), "integer")
        .when(value_count == F.col("numbers"), "double")
        .otherwise("string")
    )
    return (
        headers.select("file_name", F.posexplode("names").alias("place", "column_name"))
        .join(column_stats, ["file_name", "place"], "left")
        .fillna(0, ["value_count", "null_count"])
        .select(
            "file_name",
            (F.col("place") + 1).alias("field_no"),
            "column_name",
            inferred_type.alias("inferred_type"),
            "value_count",
            "null_count",
        )
    )
