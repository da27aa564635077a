"""Test that Poisson resampling meets the target weights deterministically, without Python UDFs."""

import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_physical_plan
from tests.llm.corpora import DOCUMENT_SCHEMA
from txnrisk.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from txnrisk.sources.small import create_small_df


@pytest.fixture
def docs(spark):
    sources = ["big"] * 9000 + ["small"] * 1000 + [None] * 250 + ["single"]
    rows = [(doc_id, "four", "en", source, 4) for doc_id, source in enumerate(sources)]
    return create_small_df(
        spark, [*rows, (-1, None, None, "blank", None)], DOCUMENT_SCHEMA
    )


def test_poisson_quantile_inverts_cdf(spark):
    def compute_exact_quantile(mean: float, draw: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(9999)
        )
        return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > draw)

    cases = [
        (m, u)
        for m in (1e-6, 0.3, 1.0, 7.5, 2000.0)
        for u in (1e-9, 0.2, 0.5, 0.9, 0.999999)
    ]
    cases_df = create_small_df(spark, cases, "mean double, draw double")
    actual = cases_df.select(poisson_quantile(F.col("mean"), F.col("draw"))).collect()
    assert [row[0] for row in actual] == [
        compute_exact_quantile(*case) for case in cases
    ]


def test_default_shares_are_proportional_to_sqrt_of_source_size(docs):
    rates = {row.source: row for row in compute_sampling_rates(docs).collect()}
    assert rates["big"].target_share == pytest.approx(3 * rates["small"].target_share)
    assert rates["small"].target_share == pytest.approx(2 * rates[None].target_share)
    assert sum(row.rate * row.n_chars for row in rates.values()) == pytest.approx(
        4 * 10251
    )
    assert rates["blank"].rate == 0


def test_mixture_matches_target_weights_including_single_document_source(docs):
    weights = {"big": 2, None: 1, "single": 1, "absent": 9}
    rows = mix_sources(
        docs, compute_sampling_rates(docs, weights, size_ratio=2)
    ).collect()
    expected = {"big": 10251, None: 5125, "single": 5125}
    assert Counter(row.source for row in rows) == pytest.approx(expected, rel=0.05)
    copy_indices = sorted(row.copy for row in rows if row.source == "single")
    assert copy_indices == list(range(len(copy_indices)))


def test_order_is_shuffled_and_depends_only_on_seed(docs):
    mixed_df = mix_sources(docs)
    assert not any(
        keyword in get_physical_plan(mixed_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    rows = mixed_df.collect()
    assert (
        rows
        == mix_sources(docs.repartition(5)).collect()
        != mix_sources(docs, seed=1).collect()
    )
    assert len({row.source for row in rows[:100]}) >= 3


def test_null_ids_are_sampled_by_text_and_duplicate_rows_get_equal_counts(spark):
    rows = [(None, f"text {i}", None, "s", None) for i in range(200)]
    rows += [(1, None, None, "s", None), (2, "", None, "s", None)] * 2
    rates_df = create_small_df(spark, [("s", 30.0)], "source string, rate double")
    mixed_rows = mix_sources(
        create_small_df(spark, rows, DOCUMENT_SCHEMA), rates_df
    ).collect()
    assert len(set(Counter(row.text for row in mixed_rows).values())) > 10
    assert set(
        Counter((row.doc_id, row.copy) for row in mixed_rows if row.doc_id).values()
    ) == {2}
