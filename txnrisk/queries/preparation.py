"""Training data preparation queries: class balancing, feature scaling and train/test splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.ml.scaling import standardize
from txnrisk.operators import balancing, splits
from txnrisk.operators.features import add_features, usable_rows
from txnrisk.queries.definitions import (
    COMPONENT_LIST,
    FRAUD_COUNT_EXPR,
    LEGIT_COUNT_EXPR,
    USABLE_CTE,
)
from txnrisk.schema import MODEL_FEATURES, PAYMENT_COLUMNS
from txnrisk.sources.tables import read_keyed_payments, read_payments


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights so that both classes contribute equally to training."""
    return balancing.class_weights(read_payments(spark, data_dir))


CLASS_WEIGHTS_SQL = f"""
WITH sizes AS (SELECT [{LEGIT_COUNT_EXPR}, {FRAUD_COUNT_EXPR}] AS counts, count(*) AS total FROM card_transactions),
classes AS (
    SELECT unnest([0, 1]) AS class_label, unnest(counts) AS class_count, total AS total_count
    FROM sizes)
SELECT *, total_count / (2 * nullif(class_count, 0)) AS class_weight FROM classes"""


def oversample_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled payments with fraud oversampled to about 10% of the rows."""
    oversampled_df = balancing.oversample(read_payments(spark, data_dir))
    return oversampled_df.select("txn_id", "copy_no", *PAYMENT_COLUMNS)


OVERSAMPLED_SQL = f"""
WITH factor AS (SELECT greatest(1, {LEGIT_COUNT_EXPR} // nullif(10 * {FRAUD_COUNT_EXPR}, 0)) FROM card_transactions)
SELECT txn_id,
    unnest(generate_series(1, if(class_label = 1, (FROM factor), 1)))::INTEGER AS copy_no,
    time_sec, {COMPONENT_LIST}, amount, class_label
FROM card_transactions WHERE class_label IN (0, 1)"""


def oversampled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts before and after oversampling, without materializing the duplicates."""
    return balancing.oversampled_counts(read_payments(spark, data_dir))


OVERSAMPLED_COUNTS_SQL = f"""
SELECT class_label, count(*) FILTER (copy_no = 1) AS source_rows, max(copy_no)::BIGINT AS copies,
    count(*) AS balanced_rows
FROM ({OVERSAMPLED_SQL}) GROUP BY class_label"""


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the model features of all usable payments to z-scores."""
    usable_df = usable_rows(add_features(read_payments(spark, data_dir)))
    return standardize(usable_df.select("txn_id", "class_label", *MODEL_FEATURES))


_Z_SCORE_EXPRS = ", ".join(
    f"""if(min({name}) OVER () = max({name}) OVER (), 0,
        ({name} - avg({name}) OVER ()) / stddev_samp({name}) OVER ()) AS {name}"""
    for name in MODEL_FEATURES
)
STANDARDIZED_FEATURES_SQL = f"""
WITH {USABLE_CTE} SELECT txn_id, class_label, {_Z_SCORE_EXPRS} FROM usable"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to train or test using a seeded 80/20 random split."""
    split_df = splits.random_split(read_keyed_payments(spark, data_dir))
    return split_df.select("txn_id", "time_sec", "amount", "class_label", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to train or test, holding out exactly 20% of each class."""
    split_df = splits.stratified_split(read_keyed_payments(spark, data_dir))
    return split_df.select("txn_id", "time_sec", "class_label", "split")


def stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its row count and a deterministic split based on its ID."""
    by_payment = read_payments(spark, data_dir).groupBy("txn_id", "class_label")
    return splits.stable_split(by_payment.agg(F.count("*").alias("row_count")))


def split_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random split's train and test class distributions, which should be similar."""
    return splits.split_distribution(
        splits.random_split(read_keyed_payments(spark, data_dir))
    )
