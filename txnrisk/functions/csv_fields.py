"""Column expressions for parsing and validating raw CSV lines.

Fields are split on every comma and stripped of spaces and double quotes. Payment fields are all
numeric, so a quoted comma is malformed input rather than part of a value. Spark's built-in CSV
parser is more lenient: it accepts ``NaN``, ``Inf`` and ``1d`` as numbers.
"""

import string
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.schema import CSV_HEADER, NUMERIC_COLUMNS

# Possessive quantifiers prevent backtracking, so matching is linear-time even on malformed lines.
_PADDING = '[ "]*+'
_INTEGER = "[+-]?+[0-9]++"
_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
# Limits the number of digits so that a matching value cannot overflow a double.
_BOUNDED_NUMBER = r"[+-]?+[0-9]{1,200}+(?:\.[0-9]*+)?+(?:[eE][+-]?+[0-9]{1,2}+)?+"
_LABEL = f"{_PADDING}[01]?+{_PADDING}"


def _build_measurements_pattern(number_pattern: str) -> str:
    return f"(?:{_PADDING}(?:{number_pattern})?+{_PADDING},){{{len(NUMERIC_COLUMNS)}}}+"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _is_finite(value: Column) -> Column:
    return F.abs(value) <= sys.float_info.max


def split_raw_fields(line: Column) -> Column:
    """Split a line on commas without stripping the fields."""
    return F.split(line, ",")


def strip_field(field: Column) -> Column:
    """Strip leading and trailing spaces and double quotes from a field."""
    return F.btrim(field, F.lit(' "'))


def split_quoted_fields(line: Column) -> Column:
    """Split an arbitrary CSV line into fields and trim surrounding spaces.

    A fully quoted field with no embedded quotes may contain commas and is returned unquoted.
    """
    # Consume an opening quote only if a closing quote ends the field. The group captures the rest.
    field_pattern = '(?:"(?=[^"]*+",))?+((?<=")[^"]*+(?=",)|[^,]*+)"?+,'
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(field_pattern))
    return F.transform(fields, lambda raw_field: F.trim(raw_field))


def parse_header(line: Column) -> Column:
    """Parse a header line into stripped column names."""
    return F.transform(split_raw_fields(line), strip_field)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, so non-ASCII characters cannot case-fold to an expected name."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def is_expected_header(line: Column) -> Column:
    """Check whether the line lists exactly the expected columns in order, ignoring case."""
    return (
        ascii_lower(F.array_join(parse_header(line), ","))
        == ",".join(CSV_HEADER).lower()
    )


def is_integer(field: Column) -> Column:
    """Check whether a stripped field consists of ASCII digits with an optional sign."""
    return _full_match(field, _INTEGER)


def is_number(field: Column) -> Column:
    """Check whether a stripped field is an ASCII decimal number that fits in a double."""
    is_finite_number = _full_match(field, _NUMBER) & _is_finite(
        field.try_cast("double")
    )
    return _full_match(field, _BOUNDED_NUMBER) | is_finite_number


def parse_line_values(line: Column) -> Column:
    """Parse a well-formed line into an array of doubles, with null for empty fields."""
    stripped_line = F.replace(F.replace(line, F.lit('"')), F.lit(" "))
    return split_raw_fields(stripped_line).try_cast("array<double>")


def get_line_error(line: Column) -> Column:
    """Return the first validation error for a data line, or null if the line is valid.

    The first pattern is a fast path that matches nearly all lines; only the rest are split and cast.
    """
    numbers = F.slice(parse_line_values(line), 1, len(NUMERIC_COLUMNS))
    return (
        F.when(
            _full_match(line, _build_measurements_pattern(_BOUNDED_NUMBER) + _LABEL),
            F.lit(None),
        )
        .when(F.size(split_raw_fields(line)) != len(CSV_HEADER), "field_count")
        .when(
            ~_full_match(line, _build_measurements_pattern(_NUMBER) + "[^,]*+"),
            "bad_number",
        )
        .when(
            ~_is_finite(F.array_min(numbers)) | ~_is_finite(F.array_max(numbers)),
            "bad_number",
        )
        .when(~_full_match(F.substring_index(line, ",", -1), _LABEL), "bad_label")
    )
