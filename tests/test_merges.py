"""Tests for merging late-arriving fraud reports and live deliveries into the Silver table."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, table_to_rows
from tests.made_up import make_delivery, create_df, payment, make_fraud_report
from tests.odd_tables import (
    make_edge_case_deliveries,
    make_edge_case_payments,
    make_edge_case_reports,
)
from txnrisk import FeatureRules, Lake
from txnrisk.plans.silver import (
    UNMATCHED_REPORTS,
    build_silver,
    merge_deliveries,
    merge_reports,
)
from txnrisk.schema import DELIVERY_SCHEMA, REPORT_SCHEMA
from txnrisk.sources.lake import SILVER


def read_ids_by_partition(lake: Lake) -> dict[str, list[int]]:
    partition_dirs = Path(lake.path(SILVER)).glob("class_label=*")
    return {
        path.name: sorted(pq.read_table(path)["txn_id"].to_pylist())
        for path in partition_dirs
    }


def test_relabelling_updates_partitions_and_class_weights(spark, lake):
    history = [
        payment(1),
        payment(1),
        payment(2, class_label=1),
        payment(3, class_label=None),
    ]
    build_silver(lake, create_df(spark, history))
    reports = [
        make_fraud_report(1, 1),
        make_fraud_report(2, 2, 0),
        make_fraud_report(3, 2, None, reported=9),
        make_fraud_report(4, 3),
    ]

    merged_df = merge_reports(lake, create_df(spark, reports, REPORT_SCHEMA))

    assert read_ids_by_partition(lake) == {
        "class_label=0": [2],
        "class_label=1": [1, 1, 3],
    }
    assert set(table_to_rows(merged_df.select("class_label", "class_weight"))) == {
        (0, 2.0),
        (1, 4 / 6),
    }


def test_unmatched_report_is_retained_until_payment_arrives(spark, lake):
    build_silver(lake, create_df(spark, [payment(1)]), drop_copies=True)
    merge_reports(
        lake,
        create_df(
            spark,
            [
                make_fraud_report(1, 2),
                make_fraud_report(1, 2),
                make_fraud_report(2, None),
            ],
            REPORT_SCHEMA,
        ),
    )
    assert sorted(table_to_rows(lake.read(UNMATCHED_REPORTS).select("report_id"))) == [
        (1,),
        (2,),
    ]

    merge_deliveries(lake, create_df(spark, [make_delivery(2)], DELIVERY_SCHEMA))
    merge_reports(lake, create_df(spark, [], REPORT_SCHEMA))

    assert read_ids_by_partition(lake) == {"class_label=0": [1], "class_label=1": [2]}
    assert table_to_rows(lake.read(UNMATCHED_REPORTS).select("report_id")) == [(2,)]


def test_correction_recomputes_features_and_preserves_label(spark, lake):
    build_silver(
        lake, create_df(spark, [payment(1, 0, 5, class_label=1)] * 2), drop_copies=True
    )
    correction = make_delivery(1, time_sec=None, amount=2000, v9=None)
    (row,) = merge_deliveries(
        lake, create_df(spark, [correction], DELIVERY_SCHEMA)
    ).collect()
    assert (row.origin, row.class_label, row.v9, row.hour_of_day) == (
        "corrected",
        1,
        None,
        None,
    )
    assert (row.is_night, row.is_small_amount, row.is_large_amount) == (0, 0, 1)


@pytest.mark.parametrize(
    ("merge", "rows", "columns"),
    [
        pytest.param(
            merge_reports, make_edge_case_reports(), REPORT_SCHEMA, id="reports"
        ),
        pytest.param(
            merge_deliveries,
            make_edge_case_deliveries(),
            DELIVERY_SCHEMA,
            id="deliveries",
        ),
    ],
)
def test_out_of_order_and_replayed_batches_match_single_merge(
    spark, merge, rows, columns
):
    def merge_batches(*batches: list[dict]) -> list[tuple]:
        lake = Lake.scratch(spark)
        build_silver(
            lake, create_df(spark, make_edge_case_payments()), drop_copies=True
        )
        for batch in batches:
            merge(lake, create_df(spark, batch, columns))
        return table_to_rows(lake.read(SILVER))

    assert_same_rows(
        merge_batches(rows[::2], rows[1::2], rows[::2]), merge_batches(rows)
    )


def test_merges_reuse_feature_rules_from_silver_build(spark, lake):
    history_df = create_df(spark, [payment(1, amount=7)])
    build_silver(lake, history_df, FeatureRules(small_amount=5), drop_copies=True)
    merge_reports(lake, create_df(spark, [], REPORT_SCHEMA))
    merged_df = merge_deliveries(
        lake, create_df(spark, [make_delivery(2, amount=4)], DELIVERY_SCHEMA)
    )
    assert sorted(table_to_rows(merged_df.select("txn_id", "is_small_amount"))) == [
        (1, 0),
        (2, 1),
    ]


def test_merges_reject_silver_without_required_merge_key(spark, lake):
    build_silver(lake, create_df(spark, [payment(1)]))
    with pytest.raises(ValueError, match="drop_copies"):
        merge_deliveries(lake, create_df(spark, [], DELIVERY_SCHEMA))
    build_silver(lake, create_df(spark, [payment(1)]).drop("txn_id"))
    with pytest.raises(ValueError, match="no txn_id"):
        merge_reports(lake, create_df(spark, [], REPORT_SCHEMA))
