"""Test that spanning links match all-pairs components, with work proportional to cluster size."""

import random
from itertools import combinations

import pytest

from txnrisk.llm.components import connected_components
from txnrisk.llm.group_matrix import spanning_links
from txnrisk.sources.scratch import stored
from txnrisk.sources.small import create_small_df

SHINGLE_SET_SCHEMA = "doc_id long, n_shingles long, copies long, tokens array<long>"


def create_sets_df(spark, sets: list[set[int]]):
    rows = [
        (doc_id, len(tokens), 1, sorted(tokens)) for doc_id, tokens in enumerate(sets)
    ]
    return stored(create_small_df(spark, rows, SHINGLE_SET_SCHEMA))


def collect_component_roots(links_df) -> dict[int, int]:
    return dict(connected_components(links_df.select("doc_id", "root")).collect())


def brute_force_component_roots(sets: list[set[int]], percent: int) -> dict[int, int]:
    roots = list(range(len(sets)))
    for (left_id, left_set), (right_id, right_set) in combinations(enumerate(sets), 2):
        if 100 * len(left_set & right_set) >= percent * len(left_set | right_set):
            min_root, max_root = sorted((roots[left_id], roots[right_id]))
            roots = [min_root if root == max_root else root for root in roots]
    return {node: root for node, root in enumerate(roots) if node != root}


@pytest.mark.parametrize(("group_size", "crowd_size"), [(1, 1), (4, 3)])
def test_components_match_brute_force_for_sparse_clusters_and_outliers(
    spark, group_size, crowd_size
):
    rng = random.Random(group_size)
    sets = [set(rng.sample(range(60), 30)) for _ in range(4)]
    while len(sets) < 300:
        sets.append(
            rng.choice(sets) ^ set(rng.sample(range(60), rng.choice([1, 2, 5, 6, 9])))
        )
    rng.shuffle(sets)
    expected = brute_force_component_roots(sets, 80)
    links_df = spanning_links(
        create_sets_df(spark, sets), 80, group_size, stored, crowd_size
    )
    assert (
        collect_component_roots(links_df) == expected
        and len(set(expected.values())) > 10
    )


def test_large_cluster_avoids_all_pairs_group_comparison(spark):
    cluster_size = 4000
    sets = [{*range(40), 100 + i} - {i % 40} for i in range(cluster_size)]
    links_df = spanning_links(create_sets_df(spark, sets), 80, 8, stored)
    assert collect_component_roots(links_df) == dict.fromkeys(range(1, cluster_size), 0)
    # Each set has one row per group that its own group was compared with, out of 500 groups.
    assert links_df.count() < 12 * cluster_size
