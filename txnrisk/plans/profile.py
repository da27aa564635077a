"""Profile the Bronze table before building downstream layers."""

from pyspark.sql import DataFrame

from txnrisk.operators import balancing, profiling
from txnrisk.operators.features import add_features
from txnrisk.settings import DEFAULT_RULES, FeatureRules
from txnrisk.sources.lake import BRONZE, QUARANTINE, Lake


def profile_bronze(
    lake: Lake, rules: FeatureRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Write Bronze's profile tables (size, nulls, class imbalance) and return them by path."""
    bronze = lake.read(BRONZE)
    tables = {
        "column_types": profiling.column_types(bronze),
        "summary": profiling.profile_summary(bronze),
        "rejected_lines": lake.read(QUARANTINE).groupBy("reason").count(),
        "null_counts": profiling.null_counts(bronze),
        "value_checks": profiling.check_values(bronze),
        "class_distribution": profiling.class_distribution(bronze),
        "class_weights": balancing.class_weights(bronze),
        "class_amount_stats": profiling.class_amount_stats(bronze),
        "feature_profile": profiling.feature_profile(add_features(bronze, rules)),
        "hour_class_histogram": profiling.hour_class_histogram(bronze),
        "earliest": profiling.get_earliest_payments(bronze),
    }
    return lake.write_all({f"profile/{name}": df for name, df in tables.items()})
