"""Tests for class weights and oversampling."""

import pytest

from tests.comparison import assert_same_rows, table_to_rows
from tests.made_up import create_df, payment
from txnrisk.operators.balancing import ClassCounts, add_class_weight, oversample


def test_unlabelled_rows_count_toward_total_and_get_legit_weight(spark):
    labels = [0, 0, 0, 0, 1, None]
    weighted_df = add_class_weight(
        create_df(spark, [payment(1, class_label=label) for label in labels])
    )
    weights = dict(table_to_rows(weighted_df.select("class_label", "class_weight")))
    assert weights == {0: 0.75, 1: 3.0, None: 0.75}


def test_missing_class_has_no_weight_and_is_not_oversampled():
    counts = ClassCounts(total=10, fraud=0, legit=10)
    assert (counts.fraud_weight, counts.legit_weight, counts.fraud_copies()) == (
        None,
        0.5,
        1,
    )


@pytest.mark.parametrize(
    ("legit", "copies"), [(5, 1), (59, 2), (1280, 64), (1300, 65), (4000, 200)]
)
def test_oversample_emits_each_copy_number_once_per_fraud_row(spark, legit, copies):
    rows = (
        [payment(1, class_label=1)] * 2
        + [payment(2)] * legit
        + [payment(3, class_label=None)]
    )
    expected = [(1, copy_no) for copy_no in range(1, copies + 1)] * 2 + [(2, 1)] * legit
    assert_same_rows(
        table_to_rows(oversample(create_df(spark, rows)).select("txn_id", "copy_no")),
        expected,
    )
