"""Test quality counts against brute force, and thresholds fitted per language and source."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.brute_force import flag_repeated_items, sliding_windows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    create_documents_df,
    assign_doc_ids,
    generate_overlapping_texts,
    split_words,
)
from txnrisk.llm import quality, quantiles, queries
from txnrisk.sources.small import create_small_df


def compute_expected_counts(text: str | None) -> tuple:
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngram_counts = Counter(sliding_windows(words, 5))
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        sum(flag_repeated_items(words, 5, lambda window: ngram_counts[window] > 1)),
    )


def collect_quality_results(spark, rows: list[tuple]) -> dict[int, tuple]:
    rows = [(doc_id, *row, None) for doc_id, row in enumerate(rows)]
    counts_df = quality.add_text_counts(create_small_df(spark, rows, DOCUMENT_SCHEMA))
    quality_df = quality.apply_quality_rules(
        counts_df, quality.fit_thresholds(counts_df, min_peers=20)
    )
    return collect_by_id(quality_df, "base_failed", "failed_rules", "kept")


def generate_text(
    rng: random.Random, word_length: int, symbol: str = "", n_words: int = 60
) -> str:
    words = ("".join(rng.choices("abcdefgh", k=word_length)) for _ in range(n_words))
    return " ".join(word + symbol for word in words)


def test_text_counts_match_brute_force(spark):
    multiline_text = "a <b>\n\n \na <b>\na <b>\r\n \n#*$%&| é\n\x1f\n\x1f"
    texts = assign_doc_ids(
        [
            *generate_overlapping_texts(1, vocabulary=2),
            multiline_text,
            "x " * 6,
            "y z\n" * 200_000,
        ]
    )
    counts_df = quality.add_text_counts(create_documents_df(spark, texts))
    assert collect_by_id(counts_df, *quality.COUNTS[:5]) == {
        doc_id: compute_expected_counts(texts[doc_id]) for doc_id in texts
    }


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.append(np.random.default_rng(1).lognormal(0, 3, 3000), np.zeros(1000))
    rows = [("all", i % 7, value) for i, value in enumerate([*values.tolist(), None])]
    values_df = create_small_df(spark, rows, "key string, part int, value double")
    merged_df = quantiles.merge(
        quantiles.build_sketches(values_df, ["key", "part"], "value"), ["key"]
    )
    probabilities = {"low": 0.1, "median": 0.5, "high": 0.99}
    _, count, *actual = quantiles.estimate_quantiles(
        merged_df, ["key"], probabilities
    ).first()
    expected = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert count == 4000 and actual == pytest.approx(
        expected, rel=quantiles.RELATIVE_ERROR, abs=0
    )


def test_thresholds_depend_on_language_and_source(spark):
    rng = random.Random(1)
    long_words, code = generate_text(rng, 10), generate_text(rng, 4, "#")
    repeated_ngram = generate_text(rng, 5, n_words=5)
    cases = [
        ((long_words, "de", "news"), (False, [], True)),
        ((long_words, "en", "news"), (False, ["word_length"], False)),
        ((code, "en", None), (False, [], True)),
        ((code, "en", "news"), (False, ["symbols"], False)),
        ((long_words, "de", "rare"), (False, [], True)),
        ((generate_text(rng, 5), None, None), (False, [], True)),
        ((generate_text(rng, 5, n_words=9), "en", "news"), (True, [], False)),
        (
            (
                f"{repeated_ngram} {generate_text(rng, 5, '', 40)} {repeated_ngram}",
                "en",
                "news",
            ),
            (False, [], True),
        ),
        (
            (
                f"{repeated_ngram} {generate_text(rng, 5, '', 39)} {repeated_ngram}",
                "en",
                "news",
            ),
            (True, [], False),
        ),
        ((None, "en", "news"), (True, [], False)),
        (("", "xx", "empty"), (True, [], False)),
    ]
    peer_specs = [
        (10, "", "de", "news"),
        (5, "", "en", "news"),
        (4, "#", "en", None),
    ] * 30
    peer_rows = [
        (generate_text(rng, length, symbol), *group)
        for length, symbol, *group in peer_specs
    ]
    actual = collect_quality_results(spark, [row for row, _ in cases] + peer_rows)
    expected = [outcome for _, outcome in cases] + [(False, [], True)] * len(peer_rows)
    assert actual == dict(enumerate(expected))


def test_quality_results_match_labels_and_filter_output(spark, medium_dir):
    quality_df = queries.quality_rules(spark, medium_dir)
    labels_df = queries.read_table(spark, medium_dir, "labels")
    labelled_df = quality_df.filter("not base_failed").join(labels_df, "doc_id")
    confusion_matrix = Counter(
        map(tuple, labelled_df.select("quality", "kept").collect())
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]

    filtered_df = quality.drop_low_quality(queries.read_table(spark, medium_dir))
    assert collect_by_id(filtered_df) == collect_by_id(quality_df.filter("kept"))
