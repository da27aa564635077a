"""Queries that validate landed CSV files and ingest them into Bronze."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import csv_checks, csv_lenient
from txnrisk.plans.bronze import load_bronze
from txnrisk.queries.definitions import CHECKED_LINES_CTE, IS_NUMBER, SPLIT_LINES_CTE
from txnrisk.schema import CSV_HEADER, PAYMENT_COLUMNS
from txnrisk.sources.lake import Lake
from txnrisk.sources.landing import LandedFiles
from txnrisk.sources.tables import read_csv_lines


def _read_landed_files(spark: SparkSession, data_dir: str) -> LandedFiles:
    return LandedFiles.from_lines(read_csv_lines(spark, data_dir))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files into Bronze and return its typed payment records."""
    return load_bronze(Lake.scratch(spark), _read_landed_files(spark, data_dir)).select(
        *PAYMENT_COLUMNS
    )


GOOD_LINES_SQL = (
    f"WITH {CHECKED_LINES_CTE} SELECT * EXCLUDE (file_name) FROM good_lines"
)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that fail validation, with their rejection reasons."""
    return csv_checks.filter_rejected_lines(
        csv_checks.validate_lines(_read_landed_files(spark, data_dir))
    )


REJECTED_LINES_SQL = f"""
WITH {CHECKED_LINES_CTE}
SELECT file_name, line_no, reason, line_text FROM checked WHERE reason IS NOT NULL"""


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expected and actual column names by position in each file's header."""
    return csv_checks.compare_headers(_read_landed_files(spark, data_dir))


HEADER_COMPARISON_SQL = f"""
WITH {SPLIT_LINES_CTE},
places AS (SELECT *, unnest(generate_series(1, greatest(31, len(names)))) AS place FROM headers)
SELECT file_name, place::INTEGER AS field_no, {list(CSV_HEADER)}[place] AS expected_name,
    names[place] AS found_name,
    coalesce(lower(expected_name) = lower(found_name), false) AS is_match
FROM places"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to detect schema drift and non-numeric values."""
    return csv_checks.infer_types(_read_landed_files(spark, data_dir))


INFERRED_TYPES_SQL = f"""
WITH {SPLIT_LINES_CTE},
named AS (
    SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM headers),
cells AS (
    SELECT file_name, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
    FROM split_lines JOIN headers USING (file_name)
    WHERE NOT is_header AND line_text <> '' AND len(fields) = len(names))
SELECT file_name, place::INTEGER AS field_no, column_name,
    CASE WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+')) FILTER (field <> '') THEN 'integer'
        WHEN bool_and({IS_NUMBER}) FILTER (field <> '') THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(*) FILTER (field <> '') AS value_count, count(*) FILTER (field = '') AS null_count
FROM named LEFT JOIN cells USING (file_name, place)
GROUP BY file_name, place, column_name"""


def csv_inferred_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each file using its own header, without enforcing a schema or rejecting rows."""
    return csv_lenient.read_by_header(_read_landed_files(spark, data_dir))


_HEADER_LOOKUP_EXPRS = ", ".join(
    f"numbers[list_position(names, '{header_name.lower()}')] AS {name}"
    for header_name, name in zip(CSV_HEADER, PAYMENT_COLUMNS, strict=True)
)
ROWS_BY_HEADER_SQL = f"""
WITH parsed AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        [trim(if(regexp_full_match(field, '"[^"]*"'), field[2:-2], field), ' ')
            FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM txn_csv_lines),
headers AS (
    SELECT file_name, [lower(name) FOR name IN fields] AS names FROM parsed WHERE is_header),
data AS (
    SELECT *, [if({IS_NUMBER}, try_cast(field AS DOUBLE), NULL) FOR field IN fields] AS numbers
    FROM parsed JOIN headers USING (file_name) WHERE NOT is_header AND trim(line_text, ' ') <> ''),
numeric AS (
    SELECT file_name FROM (SELECT *, generate_subscripts(names, 1) AS place FROM data)
    WHERE fields[place] <> '' GROUP BY file_name, place HAVING bool_and(numbers[place] IS NOT NULL))
SELECT file_name, (len(names) - coalesce(numeric_columns, 0))::INTEGER AS text_columns,
    {_HEADER_LOOKUP_EXPRS}
FROM data LEFT JOIN (SELECT file_name, count(*) AS numeric_columns FROM numeric GROUP BY ALL)
    USING (file_name)"""
