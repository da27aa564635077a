"""Payment table profiling: row counts, nulls, data quality checks and class imbalance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txnrisk.cluster import coalesce_scan
from txnrisk.functions import features
from txnrisk.functions.measures import over_all_groups, percent
from txnrisk.schema import INGESTION_TIMESTAMP, NUMERIC_COLUMNS
from txnrisk.sources.small import create_small_df

# The time span that the day feature can represent.
EXPECTED_SPAN_SEC = 2 * features.SECONDS_PER_DAY


def _distinct_payment_count(payments: DataFrame) -> Column:
    """Count distinct txn_ids, falling back to the row count if the column is missing."""
    return F.count_distinct("txn_id") if "txn_id" in payments.columns else F.count("*")


def column_types(df: DataFrame) -> DataFrame:
    """Return the position, name and data type of each column."""
    return create_small_df(
        df.sparkSession,
        [
            (position, name, dtype)
            for position, (name, dtype) in enumerate(df.dtypes, start=1)
        ],
        "column_no int, column_name string, data_type string",
    )


def profile_summary(payments: DataFrame) -> DataFrame:
    """Return a one-row summary of the table's size, class counts and time span."""
    row_count = F.count("*")
    fraud_count = F.count_if(features.is_fraud())
    legit_count = F.count_if(features.is_legit())
    return payments.agg(
        row_count.alias("row_count"),
        F.lit(len(payments.columns)).alias("column_count"),
        _distinct_payment_count(payments).alias("distinct_txns"),
        fraud_count.alias("fraud_count"),
        legit_count.alias("legit_count"),
        (row_count - fraud_count - legit_count).alias("other_count"),
        F.min("time_sec").alias("min_time_sec"),
        F.max("time_sec").alias("max_time_sec"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row with the null count of each column."""
    return df.agg(*((F.count("*") - F.count(name)).alias(name) for name in df.columns))


def check_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Validate the schema, reporting the first problem, if any, per expected or actual column.

    Possible problems are missing, unexpected, wrong_type and holds_nulls (non-nullable columns).
    """
    expected_fields = {field.name: field for field in expected_schema}
    actual_types = dict(df.dtypes)
    nulls_by_column = null_counts(df).first().asDict()

    def check_column(name: str) -> tuple:
        expected_type = (
            expected_fields[name].dataType.simpleString()
            if name in expected_fields
            else None
        )
        if name not in actual_types:
            problem = "missing"
        elif name not in expected_fields:
            problem = "unexpected"
        elif actual_types[name] != expected_type:
            problem = "wrong_type"
        elif nulls_by_column[name] and not expected_fields[name].nullable:
            problem = "holds_nulls"
        else:
            problem = None
        return (
            name,
            expected_type,
            actual_types.get(name),
            nulls_by_column.get(name),
            problem,
            problem is None,
        )

    return create_small_df(
        df.sparkSession,
        [check_column(name) for name in expected_fields | actual_types],
        "column_name string, expected_type string, stored_type string, null_rows bigint,"
        " problem string, passed boolean",
    )


def check_values(payments: DataFrame, span_sec: float = EXPECTED_SPAN_SEC) -> DataFrame:
    """Count the rows that fail each data quality rule that downstream stages rely on."""
    time = F.col("time_sec")
    failure_counts = {
        "missing_value": F.count_if(~features.all_present(NUMERIC_COLUMNS)),
        "time_out_of_range": F.count_if((time < 0) | (time >= span_sec)),
        "negative_amount": F.count_if(F.col("amount") < 0),
        "bad_label": F.count("*") - F.count_if(features.is_labelled()),
        "repeated_txn": F.count("*") - _distinct_payment_count(payments),
    }
    return (
        payments.agg(
            F.count("*").alias("checked_rows"),
            *(count.alias(rule) for rule, count in failure_counts.items()),
        )
        .unpivot("checked_rows", list(failure_counts), "rule_name", "failed_rows")
        .select("rule_name", "checked_rows", "failed_rows")
        .withColumn("passed", F.col("failed_rows") == 0)
    )


def class_distribution(payments: DataFrame) -> DataFrame:
    """Return the count and percentage of each class."""
    class_size = F.col("total_transactions")
    return (
        payments.groupBy("class_label")
        .agg(F.count("*").alias("total_transactions"))
        .withColumn(
            "percentage_distribution",
            percent(class_size, over_all_groups(F.sum(class_size)), 2),
        )
        .orderBy("class_label")
    )


def class_amount_stats(payments: DataFrame) -> DataFrame:
    """Return the mean, min, max and sample stddev of amount per class, rounded to the cent."""
    agg_funcs = {"avg": F.avg, "min": F.min, "max": F.max, "stddev": F.stddev_samp}
    columns = [
        F.round(func("amount"), 2).alias(f"{name}_amount")
        for name, func in agg_funcs.items()
    ]
    return payments.groupBy("class_label").agg(*columns).orderBy("class_label")


def hour_class_histogram(payments: DataFrame) -> DataFrame:
    """Count payments by elapsed hour and class."""
    return (
        payments.groupBy(features.elapsed_hour().alias("elapsed_hour"), "class_label")
        .agg(F.count("*").alias("txn_count"))
        .orderBy("elapsed_hour", "class_label")
    )


def feature_profile(features_df: DataFrame) -> DataFrame:
    """Return per-class means of the engineered features, to show how the classes differ."""
    # (output column, feature to average, decimal places)
    mean_specs = (
        ("avg_hour", "hour_of_day", 2),
        ("avg_amount", "amount", 2),
        ("night_rate", "is_night", 4),
        ("small_amount_rate", "is_small_amount", 4),
    )
    columns = [
        F.round(F.avg(feature), digits).alias(name)
        for name, feature, digits in mean_specs
    ]
    return features_df.groupBy("class_label").agg(*columns).orderBy("class_label")


def get_earliest_payments(payments: DataFrame, n: int = 10) -> DataFrame:
    """Return a deterministic preview of the first ``n`` payments by time, nulls last.

    The cutoff time is computed from the time column alone. Pushing it down as a filter lets
    Parquet skip the other thirty columns for nearly all of the table.
    """
    times = (
        coalesce_scan(payments.select("time_sec").dropna()).orderBy("time_sec").take(n)
    )
    if times and len(times) == n:
        payments = payments.filter(F.col("time_sec") <= times[-1].time_sec)
    tiebreak_cols = ["txn_id"] if "txn_id" in payments.columns else payments.columns
    return (
        coalesce_scan(payments)
        .orderBy(F.asc_nulls_last("time_sec"), *tiebreak_cols)
        .limit(n)
    )


def count_rows_per_load(payments: DataFrame) -> DataFrame:
    """Return the row_count of each load, excluding payments with no ingestion_timestamp."""
    ingested_at = (
        F.col(INGESTION_TIMESTAMP)
        if INGESTION_TIMESTAMP in payments.columns
        else F.lit(None).cast("timestamp")
    )
    by_load = payments.filter(ingested_at.isNotNull()).groupBy(
        ingested_at.alias(INGESTION_TIMESTAMP)
    )
    return by_load.agg(F.count("*").alias("row_count"))
