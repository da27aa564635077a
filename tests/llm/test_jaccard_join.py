"""Test the Jaccard similarity join against an all-pairs comparison."""

import random

import numpy as np
import pytest

from tests.llm.brute_force import link_similar_documents_reference
from tests.llm.corpora import (
    collect_by_id,
    create_documents_df,
    assign_doc_ids,
    generate_words,
    generate_overlapping_texts,
)
from txnrisk.llm.components import connected_components
from txnrisk.llm.jaccard_join import drop_near_duplicates, link_similar_documents
from txnrisk.llm.token_groups import TokenGroup, compute_link_matrix
from txnrisk.sources.small import create_small_df

COLUMNS = "n_shingles", "component_id", "n_links"


def assert_matches_brute_force(spark, texts, shingle_size, percent, **options):
    texts = assign_doc_ids(texts)
    result = link_similar_documents(
        create_documents_df(spark, texts), shingle_size, percent, **options
    )
    assert collect_by_id(result, *COLUMNS) == link_similar_documents_reference(
        texts, shingle_size, percent
    )


@pytest.mark.parametrize(
    ("size", "percent", "group_size", "vocabulary"), [(4, 85, 512, 5000), (2, 50, 3, 6)]
)
def test_matches_brute_force(spark, size, percent, group_size, vocabulary):
    texts = generate_overlapping_texts(size, 250, vocabulary)
    assert_matches_brute_force(spark, texts, size, percent, group_size=group_size)


def test_handles_large_cluster_chain_long_texts_and_threshold_boundary(spark):
    rng = random.Random(1)
    base, chain, long_doc, at_threshold, below_threshold = (
        generate_words(rng, n, 10**9) for n in (90, 200, 60_000, 23, 23)
    )
    texts = [
        [*base[:pos], f"edit{n}", *base[pos + 1 :]] for n, pos in enumerate(range(90))
    ]
    texts += [chain[start : start + 80] for start in range(0, 120, 5)]
    texts += [
        long_doc,
        long_doc[:54_000],
        long_doc[:30_000],
        at_threshold,
        at_threshold[:20],
        below_threshold,
        below_threshold[:19],
    ]
    assert_matches_brute_force(spark, map(" ".join, texts), 4, 85, group_size=8)


def test_prunes_group_when_union_overlap_is_below_threshold(monkeypatch):
    group = TokenGroup.of([(1, 10, 1, np.arange(10)), (2, 10, 1, np.arange(1, 11))])
    queries = TokenGroup.of([(3, 10, 1, np.arange(4, 14))])
    monkeypatch.delattr(TokenGroup, "incidence")
    assert not compute_link_matrix(queries, group, 80).any()


@pytest.mark.parametrize("block_size", [1, 1000])
def test_connected_components_of_path_and_star_graphs(spark, configure, block_size):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", block_size)
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(200, 300)),
        (7, 7),
    ]
    edges_df = create_small_df(spark, edges, "a long, b long")
    roots = dict(connected_components(edges_df, block_size=block_size).collect())
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 300), 500], 200
    )


def test_null_ids_pass_through_and_duplicate_ids_count_as_one_document(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A\nB"),
        (3, None),
        (4, ""),
    ]
    docs = create_documents_df(spark, [*rows, (5, "x"), (5, "y")])
    actual = link_similar_documents(docs).select("doc_id", *COLUMNS).collect()
    expected = (
        [(1, 1, 1, 1)] * 2
        + [(2, 1, 1, 1), (3, 0, 3, 0), (4, 0, 4, 0)]
        + [(5, 1, 5, 0)] * 2
    )
    assert sorted(map(tuple, actual), key=str) == expected + [(None,) * 4] * 2
    deduped_ids = [row.doc_id for row in drop_near_duplicates(docs).collect()]
    assert sorted(deduped_ids, key=str) == [1, 3, 4, 5, None, None]
