"""Test anchor-based substring deduplication against a brute-force scan of all windows."""

import random

import numpy as np
import pytest

from tests.llm.brute_force import remove_repeated_passages_reference
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    assign_doc_ids,
    generate_words,
    generate_overlapping_texts,
    split_words,
)
from txnrisk.llm.occurrences import Buckets
from txnrisk.llm.substring_dedup import difference_cover, remove_repeated_passages


def assert_matches_brute_force(spark, texts, window=13, period=7):
    result = remove_repeated_passages(create_documents_df(spark, texts), window, period)
    actual = collect_by_id(result, "n_words", "n_removed", "removed_spans", "kept_text")
    actual = {doc_id: (*row[:3], split_words(row[3])) for doc_id, row in actual.items()}
    assert actual == remove_repeated_passages_reference(texts, window)


def test_difference_cover_generates_every_residue():
    assert difference_cover(7) == [0, 1, 3]
    for period in range(1, 200):
        cover = np.array(difference_cover(period))
        assert len(np.unique((cover[:, None] - cover) % period)) == period
        assert len(cover) <= 1.5 * period**0.5 + 1


@pytest.mark.parametrize(
    ("window", "period", "vocabulary"),
    [(13, 7, 5000), (13, 7, 1), (50, 31, 5000), (1, 1, 5000)],
)
def test_matches_brute_force(spark, window, period, vocabulary):
    assert_matches_brute_force(
        spark,
        assign_doc_ids(generate_overlapping_texts(window, vocabulary=vocabulary)),
        window,
        period,
    )


def test_detects_full_window_at_every_alignment_and_ignores_shorter_matches(spark):
    rng, texts = random.Random(4), []
    for length in (12, 13):
        for offsets in np.ndindex(7, 7):
            passage = generate_words(rng, length, 10**9)
            texts += [
                " ".join(generate_words(rng, offset, 10**9) + passage)
                for offset in offsets
            ]
    assert_matches_brute_force(spark, dict(enumerate(texts)))


def test_multi_stage_hash_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(
        "txnrisk.llm.substring_dedup.Buckets.for_records",
        lambda *_: Buckets(50, fan_out=4),
    )
    assert Buckets(50, fan_out=4).strides() == [16, 4, 1]
    assert_matches_brute_force(spark, assign_doc_ids(generate_overlapping_texts(5)))


def test_long_text_is_matched_without_truncation(spark):
    words = generate_words(random.Random(6), 1_300_000)
    assert_matches_brute_force(
        spark, {1: " ".join(words[-13:]), 2: " ".join(words), 3: " ".join(words[5:99])}
    )


def test_preserves_whitespace_in_kept_text(spark):
    texts = {1: " a b\tc\n", 2: "x\n\na  b c\ny\tz "}
    result = remove_repeated_passages(
        create_documents_df(spark, texts), window=3, period=2
    )
    assert collect_by_id(result, "kept_text") == {1: (" a b\tc\n",), 2: ("x\n\ny\tz ",)}


def test_null_ids_pass_through_and_duplicate_ids_count_as_one_document(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (2, "x a b c"),
        (2, "x a b c"),
        (2, "y"),
    ]
    result = remove_repeated_passages(create_documents_df(spark, rows), 3, 2).select(
        "doc_id", "kept_text"
    )
    expected = [
        (1, "a b c"),
        (1, "a b c"),
        (2, "x "),
        (2, "x "),
        (2, "y"),
        (None, "a b c"),
    ]
    assert sorted(map(tuple, result.collect()), key=str) == expected
