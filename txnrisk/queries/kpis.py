"""Fraud KPIs and patterns, computed directly from the payment history."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import kpis, patterns, tiles
from txnrisk.operators.features import add_features
from txnrisk.queries.definitions import (
    FRAUD_COUNT_EXPR,
    LEGIT_COUNT_EXPR,
    PAYMENTS_CTE,
    VOLUME_AND_RATE_EXPRS,
    percent_sql,
)
from txnrisk.sources.tables import read_payments

# The seven Gold tables as CTEs over "payments", which must include the engineered features.
GOLD_TABLES_CTE = f"""
fraud_summary AS (
    SELECT class_label, count(*) AS total_transactions,
        {percent_sql("count(*)", "sum(count(*)) OVER ()")} AS pct_of_total,
        round(avg(amount), 2) AS avg_amount, round(min(amount), 2) AS min_amount,
        round(max(amount), 2) AS max_amount, round(sum(amount), 2) AS total_amount
    FROM payments GROUP BY class_label),
by_hour AS (
    SELECT hour_of_day, {VOLUME_AND_RATE_EXPRS}, {LEGIT_COUNT_EXPR} AS legit_count FROM payments GROUP BY ALL),
hourly_fraud AS (
    SELECT hour_of_day, total_txns, fraud_count, legit_count, fraud_rate_pct,
        (SELECT 1 + count(*) FROM by_hour WHERE fraud_count > own.fraud_count) AS fraud_rank
    FROM by_hour own),
daily_fraud AS (
    SELECT day_number, {VOLUME_AND_RATE_EXPRS},
        round(avg(amount) FILTER (class_label = 1), 2) AS avg_fraud_amount,
        round(avg(amount) FILTER (class_label = 0), 2) AS avg_legit_amount
    FROM payments GROUP BY ALL),
amount_buckets AS (
    SELECT amount_bucket, {VOLUME_AND_RATE_EXPRS}, round(avg(amount), 2) AS avg_amount
    FROM payments GROUP BY ALL),
night_vs_day AS (
    SELECT if(is_night = 1, 'Night (12AM-5AM)', 'Day (6AM-11PM)') AS time_of_day,
        {VOLUME_AND_RATE_EXPRS}, round(avg(amount), 2) AS avg_amount
    FROM payments GROUP BY ALL),
cumulative_fraud AS (
    SELECT hour_of_day, fraud_count AS hourly_frauds,
        (sum(fraud_count) OVER (ORDER BY hour_of_day NULLS FIRST))::BIGINT AS cumulative_frauds
    FROM by_hour),
top_frauds AS (
    SELECT txn_id, time_sec, hour_of_day, amount, amount_log, is_night, v1, v2, v3, v4, v5,
        rank() OVER (ORDER BY amount DESC NULLS LAST) AS amount_rank
    FROM payments WHERE class_label = 1 QUALIFY amount_rank <= 10)"""


def _read_payments_with_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_features(read_payments(spark, data_dir))


def fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment counts and amounts by class."""
    return kpis.fraud_summary(read_payments(spark, data_dir))


FRAUD_SUMMARY_SQL = (
    f"WITH {PAYMENTS_CTE}, {GOLD_TABLES_CTE} FROM fraud_summary ORDER BY 1 NULLS FIRST"
)


def hourly_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud count, rate and rank for each hour of the day."""
    return kpis.hourly_fraud(_read_payments_with_features(spark, data_dir))


HOURLY_FRAUD_SQL = (
    f"WITH {PAYMENTS_CTE}, {GOLD_TABLES_CTE} FROM hourly_fraud ORDER BY 1 NULLS FIRST"
)


def daily_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud rate and mean amounts between the first day and later days."""
    return kpis.daily_fraud(_read_payments_with_features(spark, data_dir))


DAILY_FRAUD_SQL = f"WITH {PAYMENTS_CTE}, {GOLD_TABLES_CTE} FROM daily_fraud ORDER BY 1"


def amount_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for six fixed amount buckets."""
    return kpis.amount_buckets(read_payments(spark, data_dir))


AMOUNT_BUCKETS_SQL = (
    f"WITH {PAYMENTS_CTE}, {GOLD_TABLES_CTE} FROM amount_buckets ORDER BY 1"
)


def night_vs_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nighttime and daytime fraud rates."""
    return kpis.night_vs_day(_read_payments_with_features(spark, data_dir))


NIGHT_VS_DAY_SQL = (
    f"WITH {PAYMENTS_CTE}, {GOLD_TABLES_CTE} FROM night_vs_day ORDER BY 1 DESC"
)


def cumulative_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative fraud count by hour of day."""
    return kpis.cumulative_fraud(_read_payments_with_features(spark, data_dir))


CUMULATIVE_FRAUD_SQL = f"""
WITH {PAYMENTS_CTE}, {GOLD_TABLES_CTE} FROM cumulative_fraud ORDER BY 1 NULLS FIRST"""


def top_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten fraudulent payments by amount, including ties."""
    return kpis.top_frauds(_read_payments_with_features(spark, data_dir))


TOP_FRAUDS_SQL = f"WITH {PAYMENTS_CTE}, {GOLD_TABLES_CTE} FROM top_frauds"


def fraud_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a drill-down cube of fraud rates by day, night flag and amount bucket."""
    return kpis.segment_totals(_read_payments_with_features(spark, data_dir))


SEGMENT_TOTALS_SQL = f"""
WITH {PAYMENTS_CTE}
SELECT day_number, is_night, amount_bucket, {VOLUME_AND_RATE_EXPRS}
FROM payments GROUP BY CUBE (day_number, is_night, amount_bucket) HAVING count(*) > 0"""


def amount_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each exact amount decile."""
    return tiles.amount_tiles(read_payments(spark, data_dir)).withColumnRenamed(
        "tile", "decile"
    )


AMOUNT_DECILES_SQL = f"""
WITH tiled AS (
    SELECT *, ntile(10) OVER (ORDER BY amount, txn_id) AS tile
    FROM card_transactions WHERE amount IS NOT NULL)
SELECT tile::INTEGER AS decile, {VOLUME_AND_RATE_EXPRS},
    min(amount) AS min_amount, max(amount) AS max_amount, avg(amount) AS avg_amount
FROM tiled GROUP BY tile"""


def amount_deciles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for each amount decile using approximate boundaries."""
    deciles_df = tiles.estimated_amount_tiles(read_payments(spark, data_dir))
    return deciles_df.withColumnRenamed("tile", "decile")


def fraud_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's fraud rate with that of the preceding six hours to detect spikes."""
    return patterns.fraud_timeline(read_payments(spark, data_dir))


FRAUD_TIMELINE_SQL = f"""
WITH {PAYMENTS_CTE},
hours AS (SELECT elapsed_hour, {VOLUME_AND_RATE_EXPRS} FROM payments WHERE time_sec NOTNULL GROUP BY ALL)
SELECT *, (sum(fraud_count) OVER (ORDER BY elapsed_hour))::BIGINT AS cumulative_frauds,
    {percent_sql("sum(fraud_count) OVER past", "sum(total_txns) OVER past")} AS baseline_rate_pct
FROM hours WINDOW past AS (ORDER BY elapsed_hour RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING)"""


def card_testing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more payments of the same small amount, at most a minute apart."""
    return patterns.card_testing_bursts(read_payments(spark, data_dir))


CARD_TESTING_BURSTS_SQL = f"""
WITH small AS (
    SELECT DISTINCT txn_id, amount, time_sec, class_label FROM card_transactions
    WHERE time_sec IS NOT NULL AND amount >= 0 AND amount < 10),
gaps AS (
    SELECT *, time_sec - lag(time_sec) OVER (PARTITION BY amount ORDER BY time_sec) AS gap
    FROM small),
bursts AS (
    SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY amount ORDER BY time_sec) AS burst
    FROM gaps)
SELECT amount, min(time_sec) AS start_sec, max(time_sec) AS end_sec, count(*) AS txn_count,
    {FRAUD_COUNT_EXPR} AS fraud_count
FROM bursts GROUP BY amount, burst HAVING count(*) >= 3"""
