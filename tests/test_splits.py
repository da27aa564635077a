"""Tests for train/test splits and cross-validation folds."""

import math
import shutil
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, table_to_rows
from tests.made_up import DAY, make_csv_text, create_df, payment, create_parquet_df
from txnrisk import TrainingSettings
from txnrisk.operators import splits
from txnrisk.operators.row_keys import with_row_key
from txnrisk.queries import preparation
from txnrisk.schema import PAYMENT_COLUMNS
from txnrisk.sources.csv_import import read_payment_csv
from txnrisk.sources.tables import read_payments_with_row_key, read_payments


def assert_holdout_fraction_per_group(
    split_pdf: pd.DataFrame, group_keys: pd.Series
) -> None:
    for _, group in split_pdf.groupby(group_keys, dropna=False):
        if len(group) >= 100:
            holdout_count = (group.split == "test").sum()
            assert abs(holdout_count - len(group) / 5) <= 1.6 * math.sqrt(len(group))


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query", [preparation.random_split, preparation.stratified_split]
)
def test_assigns_each_row_to_one_split_without_class_or_time_bias(
    spark, request, query, tables
):
    data_dir = request.getfixturevalue(tables)
    split_df = query(spark, data_dir)
    passthrough_df = split_df.drop("split")
    source_df = read_payments(spark, data_dir).select(*passthrough_df.columns)
    assert_same_rows(table_to_rows(passthrough_df), table_to_rows(source_df))

    split_pdf = split_df.toPandas()
    assert set(split_pdf.split) <= {"train", "test"}
    assert_holdout_fraction_per_group(split_pdf, split_pdf.class_label)
    assert_holdout_fraction_per_group(split_pdf, split_pdf.time_sec < DAY)


@pytest.mark.parametrize("split", [splits.random_split, splits.stratified_split])
def test_split_depends_on_seed_but_not_partitioning(spark, tmp_path, configure, split):
    def get_holdout_ids(settings: TrainingSettings) -> set:
        create_parquet_df(spark, tmp_path, [payment(txn_id) for txn_id in range(1000)])
        payments_df = read_payments_with_row_key(spark, str(tmp_path))
        return set(
            table_to_rows(
                split(payments_df, settings).where(splits.is_test()).select("txn_id")
            )
        )

    baseline_ids = get_holdout_ids(TrainingSettings())
    assert get_holdout_ids(TrainingSettings(seed=1)) != baseline_ids
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    configure("spark.sql.shuffle.partitions", 23)
    assert get_holdout_ids(TrainingSettings()) == baseline_ids


def test_split_is_unchanged_after_identical_rewrite(spark, lake):
    first, second = (
        sorted(
            table_to_rows(
                splits.random_split(lake.write("silver/numbers", spark.range(500)))
            )
        )
        for _ in range(2)
    )
    assert first == second


@pytest.mark.parametrize(
    "layout", [{"maxRecordsPerFile": 2}, {"partitionBy": "txn_id"}]
)
def test_duplicate_rows_in_many_files_are_sampled_independently(
    spark, tmp_path, layout
):
    duplicates_df = create_df(
        spark, [payment(0) | {"txn_id": i // 2} for i in range(200)]
    )
    duplicates_df.coalesce(1).write.save(str(tmp_path / "first"), **layout)
    shutil.copytree(tmp_path / "first", tmp_path / "moved here")

    split_pdf, relocated_pdf = (
        splits.random_split(
            read_payments_with_row_key(spark, str(tmp_path / dir_name))
        ).toPandas()
        for dir_name in ("first", "moved here")
    )
    assert split_pdf.row_key.is_unique and set(split_pdf.row_key) == set(
        relocated_pdf.row_key
    )
    assert_holdout_fraction_per_group(split_pdf, split_pdf.class_label)


def test_split_of_unkeyed_rows_is_independent_of_source_and_order(spark, tmp_path):
    rows = [payment(txn_id) for txn_id in range(600)] + [
        payment(0, class_label=1)
    ] * 300
    (tmp_path / "payments.csv").write_text(make_csv_text(rows))
    csv_split_df = splits.random_split(read_payment_csv(spark, str(tmp_path)))
    reordered_df = create_df(spark, rows[::-1]).select(*PAYMENT_COLUMNS).repartition(7)
    in_memory_split_df = splits.random_split(reordered_df)
    assert_same_rows(table_to_rows(csv_split_df), table_to_rows(in_memory_split_df))

    split_pdf = csv_split_df.toPandas()
    assert len(split_pdf) == len(rows) and split_pdf.row_key.is_unique
    assert_holdout_fraction_per_group(split_pdf, split_pdf.class_label)


def test_heavily_duplicated_rows_get_unique_keys(spark):
    keyed_df = with_row_key(
        spark.range(25_003).select(F.least("id", F.lit(2)).alias("value"))
    )
    counts_df = keyed_df.groupBy("value").agg(F.count("*"), F.count_distinct("row_key"))
    assert sorted(table_to_rows(counts_df)) == [
        (0, 1, 1),
        (1, 1, 1),
        (2, 25_001, 25_001),
    ]


def test_stratified_split_has_exact_holdout_count_per_class(spark, tmp_path):
    class_sizes = {0: 998, 1: 13, 2: 2, 3: 3, None: 7}
    rows = [
        payment(1, class_label=label)
        for label, size in class_sizes.items()
        for _ in range(size)
    ]
    split_df = splits.stratified_split(create_parquet_df(spark, tmp_path, rows))
    holdout_counts = dict(
        table_to_rows(split_df.groupBy("class_label").agg(F.count_if(splits.is_test())))
    )
    assert holdout_counts == {0: 200, 1: 3, 2: 0, 3: 1, None: 1}


def test_fold_sizes_per_class_differ_by_at_most_one_row(spark):
    payments_df = create_df(
        spark, [payment(n, class_label=int(n < 11)) for n in range(511)]
    )
    folds_df = splits.assign_stratified_folds(payments_df, 3)
    fold_sizes = Counter(table_to_rows(folds_df.select("class_label", "fold")))
    assert sorted(fold_sizes[0, fold] for fold in (1, 2, 3)) == [166, 167, 167]
    assert sorted(fold_sizes[1, fold] for fold in (1, 2, 3)) == [3, 4, 4]


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_stable_split_assignment_is_independent_of_other_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    split_pdf = preparation.stable_split(spark, data_dir).toPandas().set_index("txn_id")
    assert split_pdf.index.is_unique
    assert split_pdf.row_count.sum() == read_payments(spark, data_dir).count()
    assert_holdout_fraction_per_group(split_pdf, split_pdf.class_label)

    sample_ids = split_pdf.index[::-40].tolist()
    sample_pdf = splits.stable_split(
        create_df(spark, map(payment, sample_ids * 2))
    ).toPandas()
    assert sample_pdf.split.tolist() == split_pdf.split[sample_pdf.txn_id].tolist()


def test_split_distribution_matches_random_split(spark, odd_dir):
    split_df = preparation.random_split(spark, odd_dir)
    counts = Counter(table_to_rows(split_df.select("split", "class_label")))
    distribution = preparation.split_distribution(spark, odd_dir).collect()
    assert len(distribution) == 2 * len({label for _, label in counts})
    for row in distribution:
        split_size = sum(
            count
            for (split_name, _), count in counts.items()
            if split_name == row.split
        )
        assert row.row_count == counts[row.split, row.class_label]
        assert (
            row.class_total
            == counts["train", row.class_label] + counts["test", row.class_label]
        )
        assert row.pct == pytest.approx(100 * row.row_count / split_size, abs=0.00005)


def test_empty_split_is_reported_with_null_percentage(spark):
    train_only_df = create_df(spark, [payment(1)]).withColumn("split", F.lit("train"))
    expected = {("train", 0, 1, 1, 100.0), ("test", 0, 1, 0, None)}
    assert set(table_to_rows(splits.split_distribution(train_only_df))) == expected
