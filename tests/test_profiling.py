"""Tests for profiling and validating tables with schema drift."""

from pyspark.sql import functions as F

from tests.comparison import table_to_rows
from tests.made_up import create_df, payment
from txnrisk.operators import profiling
from txnrisk.queries.profiling import schema_check
from txnrisk.schema import PAYMENT_SCHEMA


def test_expected_schema_passes_validation(spark, odd_dir):
    result_df = schema_check(spark, odd_dir).select("column_name", "passed")
    assert table_to_rows(result_df) == [(name, True) for name in PAYMENT_SCHEMA.names]


def test_check_schema_reports_each_violation_type(spark):
    overrides = {
        "txn_id": F.lit(None).cast("long"),
        "amount": F.lit("5"),
        "note": F.lit("x"),
    }
    drifted_df = (
        create_df(spark, [payment(1, v2=None)]).drop("v1").withColumns(overrides)
    )
    violations_df = profiling.check_schema(drifted_df, PAYMENT_SCHEMA).filter(
        "NOT passed"
    )
    assert dict(table_to_rows(violations_df.select("column_name", "problem"))) == {
        "txn_id": "holds_nulls",
        "v1": "missing",
        "amount": "wrong_type",
        "note": "unexpected",
    }


def test_column_types_lists_position_name_and_type(spark):
    df = create_df(spark, []).select("amount", "class_label")
    expected = [(1, "amount", "double"), (2, "class_label", "int")]
    assert table_to_rows(profiling.column_types(df)) == expected


def test_profiles_payments_without_txn_id(spark):
    payments_df = create_df(
        spark, [payment(1, None), payment(2, 5), payment(2, 5)]
    ).drop("txn_id")
    assert profiling.profile_summary(payments_df).first().distinct_txns == 3
    violations_df = (
        profiling.check_values(payments_df)
        .filter("NOT passed")
        .select("rule_name", "failed_rows")
    )
    assert table_to_rows(violations_df) == [("missing_value", 1)]
    assert table_to_rows(
        profiling.get_earliest_payments(payments_df).select("time_sec")
    ) == [(5,), (5,), (None,)]
