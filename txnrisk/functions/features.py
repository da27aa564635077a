"""Time, amount and label expressions over payment columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.schema import PCA_COLUMNS, FRAUD, LEGIT, NUMERIC_COLUMNS
from txnrisk.settings import DEFAULT_RULES, FLAG_THRESHOLD, FeatureRules

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def elapsed_hour() -> Column:
    """Return the number of whole hours since the first payment."""
    return F.floor(F.col("time_sec") / SECONDS_PER_HOUR)


def hour_of_day() -> Column:
    """Return the hour of day (0-23), or null if the time is null."""
    return F.pmod(elapsed_hour(), F.lit(24))


def day_number() -> Column:
    """Return 1 for the first day, or 2 for any later or null time."""
    return 2 - flag(F.col("time_sec") < SECONDS_PER_DAY)


def is_night(rules: FeatureRules = DEFAULT_RULES) -> Column:
    """Flag night hours, when few cardholders are awake to notice a charge."""
    return flag(hour_of_day() <= rules.last_night_hour)


def time_of_day(rules: FeatureRules = DEFAULT_RULES) -> Column:
    """Map the ``is_night`` column to its report label."""
    return F.when(F.col("is_night") == 1, rules.night_label).otherwise(rules.day_label)


def amount_log() -> Column:
    """Return ln(1 + amount) to reduce right skew. Refunds of 1 or more yield null."""
    return F.log1p("amount")


def is_small_amount(rules: FeatureRules = DEFAULT_RULES) -> Column:
    """Flag amounts below the small-amount threshold, which are typical of card testing."""
    return flag(F.col("amount") < rules.small_amount)


def is_large_amount(rules: FeatureRules = DEFAULT_RULES) -> Column:
    """Flag amounts strictly above the large-amount threshold."""
    return flag(F.col("amount") > rules.large_amount)


def amount_bucket(rules: FeatureRules = DEFAULT_RULES) -> Column:
    """Return the label of the first bucket whose bound exceeds the amount; nulls get the top one."""
    bucket_exprs = [
        F.when(F.col("amount") < upper_bound, label)
        for upper_bound, label in rules.amount_bands
    ]
    return F.coalesce(*bucket_exprs, F.lit(rules.top_band))


def feature_family(feature: Column) -> Column:
    """Classify a feature name as an anonymized PCA component or an engineered feature."""
    return F.when(feature.isin(*PCA_COLUMNS), "PCA").otherwise("Engineered")


def is_fraud() -> Column:
    """Check whether the payment is labelled as fraud."""
    return F.col("class_label") == FRAUD


def is_legit() -> Column:
    """Check whether the payment is labelled as legitimate."""
    return F.col("class_label") == LEGIT


def is_labelled() -> Column:
    """Check whether the label is one of the two valid classes."""
    return F.col("class_label").isin(LEGIT, FRAUD)


def is_flagged(score_col: str = "score") -> Column:
    """Check whether the fraud probability in ``score_col`` exceeds the alert threshold."""
    return F.col(score_col) > FLAG_THRESHOLD


def all_present(columns: tuple[str, ...]) -> Column:
    """Check whether all the given columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def is_scorable() -> Column:
    """Check whether every model feature can be computed for the payment."""
    return all_present(NUMERIC_COLUMNS) & (F.col("amount") > -1)
