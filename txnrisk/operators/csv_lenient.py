"""Read landed CSV files permissively, using each file's own header, for initial exploration.

A file's first line is always treated as its header. Every later line is a row, unless it is empty
or contains only spaces. Missing and empty fields become null, and extra fields are dropped.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions import csv_fields
from txnrisk.operators.joins import join_lookup
from txnrisk.schema import CSV_HEADER, PAYMENT_COLUMNS
from txnrisk.sources.landing import LandedFiles


def describe_files(landed: LandedFiles) -> DataFrame:
    """Return each file's row_count, with the name and ``is_numeric`` flag of each column.

    A column is numeric if it has values and all of them are finite decimal numbers.
    """
    headers = landed.files.withColumn(
        "names", csv_fields.split_quoted_fields(F.col("header_text"))
    )
    column_counts = headers.select(
        "file_name", "header_no", F.size("names").alias("width")
    )
    field = F.col("field")
    column_stats = (
        _split_data_lines(landed, column_counts)
        .select(
            "file_name",
            F.posexplode(F.slice("fields", 1, "width")).alias("place", "field"),
        )
        .groupBy("file_name", "place")
        .agg(
            F.count("*").alias("row_count"),
            F.bool_and(F.when(field != "", csv_fields.is_number(field))).alias(
                "is_numeric"
            ),
        )
    )
    # Every row has a first field, so the highest per-column count is the file's row count.
    row_count = F.max("row_count").over(Window.partitionBy("file_name"))
    columns = headers.select(
        "file_name", F.posexplode("names").alias("place", "column_name")
    )
    return columns.join(column_stats, ["file_name", "place"], "left").select(
        *("file_name", F.zeroifnull(row_count).alias("row_count")),
        *((F.col("place") + 1).alias("field_no"), "column_name"),
        F.col("is_numeric").eqNullSafe(True).alias("is_numeric"),
    )


def read_by_header(landed: LandedFiles) -> DataFrame:
    """Return each row's file name, the file's text_columns count, and the payment columns.

    Each payment column is read as a double from the first column matching its CSV name
    (case-insensitive). It is null if the column is missing or the value is not numeric.
    """
    header_names = F.transform(
        csv_fields.split_quoted_fields(F.col("header_text")), csv_fields.ascii_lower
    )
    expected_names = F.lit([name.lower() for name in CSV_HEADER])
    indices = F.transform(
        expected_names,
        lambda name: (F.array_position(header_names, name) - 1).cast("int"),
    )
    text_count = F.count_if(~F.col("is_numeric")).cast("int").alias("text_columns")
    text_column_counts = describe_files(landed).groupBy("file_name").agg(text_count)
    layouts = landed.files.join(text_column_counts, "file_name")
    layouts = layouts.select(
        "file_name", "header_no", "text_columns", indices.alias("places")
    )

    fields = F.transform("places", lambda index: F.get("fields", index))
    numbers = F.transform(
        fields, lambda f: F.when(csv_fields.is_number(f), f.try_cast("double"))
    )
    return (
        _split_data_lines(landed, layouts)
        .withColumn("numbers", numbers)
        .select(
            *("file_name", "text_columns"),
            *(
                F.col("numbers")[index].alias(name)
                for index, name in enumerate(PAYMENT_COLUMNS)
            ),
        )
    )


def _split_data_lines(landed: LandedFiles, file_metadata: DataFrame) -> DataFrame:
    """Split each data line into ``fields``. The explode avoids re-evaluating the split per use."""
    non_blank = landed.lines.filter(F.trim("line_text") != "")
    data_lines = join_lookup(non_blank, file_metadata, "file_name").filter(
        F.col("line_no") > F.col("header_no")
    )
    fields = csv_fields.split_quoted_fields(F.col("line_text"))
    return data_lines.withColumn("fields", F.explode(F.array(fields)))
