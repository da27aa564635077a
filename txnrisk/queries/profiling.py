"""Exact and approximate profiling queries for the payment history."""

import logging

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import profiling, sketches
from txnrisk.operators.features import add_features
from txnrisk.queries.definitions import (
    FRAUD_COUNT_EXPR,
    IS_COMPLETE,
    LEGIT_COUNT_EXPR,
    PAYMENTS_CTE,
    percent_sql,
)
from txnrisk.schema import PAYMENT_COLUMNS, PAYMENT_SCHEMA
from txnrisk.sources.tables import read_payments

log = logging.getLogger(__name__)


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the schema and return a one-row summary of table size, class counts and time range."""
    payments_df = read_payments(spark, data_dir, as_stored=True)
    log.info(
        "columns: %s",
        ", ".join(f"{name} {dtype}" for name, dtype in payments_df.dtypes),
    )
    return profiling.profile_summary(payments_df)


PROFILE_SUMMARY_SQL = f"""
SELECT count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE card_transactions))::INTEGER AS column_count,
    count(DISTINCT txn_id) AS distinct_txns, {FRAUD_COUNT_EXPR} AS fraud_count, {LEGIT_COUNT_EXPR} AS legit_count,
    count(*) FILTER (class_label IS NULL OR class_label NOT IN (0, 1)) AS other_count,
    min(time_sec) AS min_time_sec, max(time_sec) AS max_time_sec
FROM card_transactions"""


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each column's stored type and null count against the schema expected downstream."""
    return profiling.check_schema(
        read_payments(spark, data_dir, as_stored=True), PAYMENT_SCHEMA
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column."""
    return profiling.null_counts(read_payments(spark, data_dir, as_stored=True))


NULL_COUNTS_SQL = "SELECT {} FROM card_transactions".format(
    ", ".join(
        f"count(*) FILTER ({name} IS NULL) AS {name}" for name in PAYMENT_SCHEMA.names
    )
)


def value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with nulls, out-of-range times, negative amounts, bad labels or duplicate IDs."""
    return profiling.check_values(read_payments(spark, data_dir))


VALUE_CHECKS_SQL = f"""
WITH counted AS (
    SELECT count(*) AS checked_rows,
        count(*) FILTER (NOT ({IS_COMPLETE})) AS missing_value,
        count(*) FILTER (time_sec < 0 OR time_sec >= 172800) AS time_out_of_range,
        count(*) FILTER (amount < 0) AS negative_amount,
        count(*) FILTER (class_label IS NULL OR class_label NOT IN (0, 1)) AS bad_label,
        count(*) - count(DISTINCT txn_id) AS repeated_txn
    FROM card_transactions)
SELECT rule_name, checked_rows, failed_rows, failed_rows = 0 AS passed
FROM counted UNPIVOT (failed_rows FOR rule_name IN (
    missing_value, time_out_of_range, negative_amount, bad_label, repeated_txn))"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of each class to show the class imbalance."""
    return profiling.class_distribution(read_payments(spark, data_dir))


CLASS_DISTRIBUTION_SQL = f"""
SELECT class_label, count(*) AS total_transactions,
    {percent_sql("count(*)", "sum(count(*)) OVER ()", 2)} AS percentage_distribution
FROM card_transactions GROUP BY class_label"""


def class_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum, maximum and standard deviation of the amount per class."""
    return profiling.class_amount_stats(read_payments(spark, data_dir))


CLASS_AMOUNT_STATS_SQL = """
SELECT class_label, round(avg(amount), 2) AS avg_amount, round(min(amount), 2) AS min_amount,
    round(max(amount), 2) AS max_amount, round(stddev_samp(amount), 2) AS stddev_amount
FROM card_transactions GROUP BY class_label"""


def hour_class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by elapsed hour and class."""
    return profiling.hour_class_histogram(read_payments(spark, data_dir))


HOUR_CLASS_HISTOGRAM_SQL = f"""
WITH {PAYMENTS_CTE}
SELECT elapsed_hour, class_label, count(*) AS txn_count FROM payments GROUP BY ALL"""


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class means of the time and amount features."""
    return profiling.feature_profile(add_features(read_payments(spark, data_dir)))


FEATURE_PROFILE_SQL = f"""
WITH {PAYMENTS_CTE}
SELECT class_label, round(avg(hour_of_day), 2) AS avg_hour, round(avg(amount), 2) AS avg_amount,
    round(avg(is_night), 4) AS night_rate, round(avg(is_small_amount), 4) AS small_amount_rate
FROM payments GROUP BY class_label"""


def earliest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest payments as a deterministic preview."""
    return profiling.get_earliest_payments(
        read_payments(spark, data_dir).select("txn_id", *PAYMENT_COLUMNS)
    )


EARLIEST_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (ingestion_timestamp) FROM card_transactions
ORDER BY time_sec NULLS LAST, txn_id LIMIT 10"""


def column_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-class quartiles and tail quantiles of the amount and each PCA component."""
    return sketches.class_quantiles(read_payments(spark, data_dir))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each column."""
    return sketches.distinct_counts(read_payments(spark, data_dir, as_stored=True))


def frequent_amounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts that occur in at least 0.5% of payments, with approximate counts."""
    return sketches.frequent_amounts(read_payments(spark, data_dir))
