"""Test bottom-k sketch estimates against the exact shingle sets."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import shingles
from tests.llm.corpora import generate_words
from txnrisk.llm import fingerprints
from txnrisk.llm.fingerprints import fingerprint
from txnrisk.sources.small import create_small_df


def compute_estimates(spark, pairs: list[tuple], k: int = 128) -> list[tuple]:
    sketches_df = create_small_df(spark, pairs, "a string, b string").select(
        fingerprint("a", k).alias("a"), fingerprint("b", k).alias("b")
    )
    a, b = F.col("a"), F.col("b")
    metrics = fingerprints.estimate_jaccard(a, b, k), fingerprints.estimate_containment(
        a, b, k
    )
    return sketches_df.select(
        *metrics, fingerprints.estimate_distinct_shingles(a, k)
    ).collect()


@pytest.mark.parametrize(("n_words", "error"), [(100, 1e-12), (50_000, 0.1)])
def test_estimates_are_exact_for_short_texts_and_close_for_long_texts(
    spark, n_words, error
):
    words = generate_words(random.Random(1), 2 * n_words)
    offsets = range(0, n_words + 1, n_words // 4)
    pairs = [
        (" ".join(words[:n_words]), " ".join(words[offset:])) for offset in offsets
    ]
    for texts, actual in zip(
        pairs, compute_estimates(spark, pairs, k=1024), strict=True
    ):
        a, b = (shingles(text, 5) for text in texts)
        assert actual[:2] == pytest.approx(
            (len(a & b) / len(a | b), len(a & b) / len(a)), abs=error
        )
        assert actual[2] == pytest.approx(len(a), rel=error)


def test_empty_and_short_texts(spark):
    pairs = [
        (None, " "),
        ("", "word"),
        ("word", None),
        ("Two\twords", "two words"),
        ("a", "a b"),
    ]
    expected = [(1, None, 0), (0, None, 0), (0, 0, 1), (1, 1, 1), (0, 0, 1)]
    assert compute_estimates(spark, pairs) == expected


def test_merged_fingerprints_of_overlapping_chunks_match_full_text(spark):
    words = generate_words(random.Random(2), 1000)
    rows = [("book", " ".join(words[start : start + 504])) for start in (0, 500)]
    rows += [("whole", " ".join(words)), (None, None)]
    chunks_df = create_small_df(spark, rows, "key string, text string")
    chunks_df = chunks_df.withColumn("fingerprint", fingerprint("text"))
    merged = dict(fingerprints.merge_fingerprints_by_key(chunks_df, ["key"]).collect())
    assert (
        merged["book"] == merged["whole"]
        and len(merged["whole"]) == 128
        and merged[None] == []
    )

    chunk_sketches = (F.lit(row.fingerprint) for row in chunks_df.take(2))
    (merged_hex,) = (
        spark.range(1)
        .select(fingerprints.to_hex(fingerprints.merge(*chunk_sketches)))
        .first()
    )
    assert merged_hex == "".join(f"{value:016x}" for value in merged["whole"])
