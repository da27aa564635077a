"""Add engineered features to payments."""

from pyspark.sql import DataFrame

from txnrisk.functions import features
from txnrisk.schema import CSV_HEADER, PAYMENT_COLUMNS
from txnrisk.settings import DEFAULT_RULES, FeatureRules


def add_time_features(
    payments: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Add or overwrite hour_of_day, day_number and is_night."""
    return payments.withColumns(
        {
            "hour_of_day": features.hour_of_day(),
            "day_number": features.day_number(),
            "is_night": features.is_night(rules),
        }
    )


def add_amount_features(
    payments: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Add or overwrite amount_log, is_small_amount and is_large_amount."""
    return payments.withColumns(
        {
            "amount_log": features.amount_log(),
            "is_small_amount": features.is_small_amount(rules),
            "is_large_amount": features.is_large_amount(rules),
        }
    )


def add_features(payments: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Add or overwrite all six engineered features."""
    return add_amount_features(add_time_features(payments, rules), rules)


def usable_rows(payments: DataFrame) -> DataFrame:
    """Return the payments usable for training: labelled, and with every feature defined."""
    return payments.filter(features.is_labelled() & features.is_scorable())


def from_csv_names(payments: DataFrame) -> DataFrame:
    """Rename CSV header columns (Time, V1, Amount, Class) to the payment schema names."""
    return payments.withColumnsRenamed(
        dict(zip(CSV_HEADER, PAYMENT_COLUMNS, strict=True))
    )


def to_csv_names(payments: DataFrame) -> DataFrame:
    """Rename payment columns to the CSV header names, for SQL written against those names."""
    return payments.withColumnsRenamed(
        dict(zip(PAYMENT_COLUMNS, CSV_HEADER, strict=True))
    )
