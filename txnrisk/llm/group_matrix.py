"""Find links between similar token sets using a matrix of per-group token unions.

Input rows have ``doc_id``, ``n_shingles``, ``copies`` and ascending ``tokens``. Output rows have
``doc_id``, a ``root`` that it is connected to, and ``n_links``; a set may produce several rows.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.cluster import get_task_count
from txnrisk.llm import token_groups
from txnrisk.llm.arrays import list_rows, batch_by_size
from txnrisk.llm.components import connected_components
from txnrisk.llm.token_groups import GROUP_TYPE, TokenGroup
from txnrisk.sources.scratch import Materializer

# A token is considered hot if it occurs in more than this many groups.
CROWD_SIZE = 64

_TOKENS_PER_GROUP = 2**17
_LINK_SCHEMA = "doc_id long, root long, n_links long"

Batches = Iterator[pa.RecordBatch]


class _GroupMatrix(NamedTuple):
    """The groups, each ``query`` group's probe tokens, and a token-to-group inverted index."""

    groups: DataFrame
    probes: DataFrame
    holders: DataFrame


def all_links(
    sets: DataFrame, percent: int, group_size: int, store: Materializer
) -> DataFrame:
    """Return links whose ``n_links`` sum to the exact number of matches for each set."""
    groups, probes, postings = _build_matrix(
        _with_null_family(sets), percent, group_size, store
    )
    return store(
        _verify_candidate_groups(groups, probes.join(postings, "token"), percent)
    )


def spanning_links(
    sets: DataFrame,
    percent: int,
    group_size: int,
    store: Materializer,
    crowd_size: int = CROWD_SIZE,
) -> DataFrame:
    """Return enough links to form the same components as ``all_links``, without exact counts.

    Groups in a large near-duplicate cluster probe the same tokens, which would cause an all-pairs
    comparison. The first pass therefore matches a hot token only to its highest-weight group, which
    connects most of the cluster. The second pass regroups the members of hot-token groups by
    component and never pairs groups from the same component.
    """
    groups, probes, postings = _build_matrix(
        _with_null_family(sets), percent, group_size, store
    )
    probes = store(probes)
    is_hot = F.col("count") > crowd_size
    hot_postings = store(
        postings.filter(is_hot).join(probes.select("token").distinct(), "token")
    )
    max_weight_posting = F.max_by(F.struct("*"), F.struct("weight", "group_id")).alias(
        "hub"
    )
    hubs = hot_postings.groupBy("token").agg(max_weight_posting).select("hub.*")
    hits = probes.join(postings.filter(~is_hot).unionByName(hubs), "token")
    links = store(_verify_candidate_groups(groups, hits, percent))
    if hot_postings.isEmpty():
        return links

    hot_groups = groups.join(hot_postings.select("group_id").distinct(), "group_id")
    members = hot_groups.select(F.explode("group.doc_ids").alias("doc_id"))
    regrouped = sets.join(_with_family(members, links, group_size, store), "doc_id")
    matrix = _build_matrix(regrouped, percent, group_size, store)
    return links.union(
        store(
            _verify_candidate_groups(
                matrix.groups, _find_cross_family_hits(matrix), percent
            )
        )
    )


def _with_null_family(sets: DataFrame) -> DataFrame:
    return sets.withColumn("family", F.lit(None).cast("long"))


def _with_family(
    members: DataFrame, links: DataFrame, group_size: int, store: Materializer
) -> DataFrame:
    """Add each member's component id as ``family``, or null if the component can't fill a group."""
    roots = connected_components(links.select("doc_id", "root"), store)
    large_components = store(
        roots.groupBy("root").count().filter(F.col("count") >= group_size)
    )
    families = (
        roots.join(large_components, "root")
        .select("node", "root")
        .union(large_components.select("root", "root"))
    )
    return members.join(families.toDF("doc_id", "family"), "doc_id", "left")


def _find_cross_family_hits(matrix: _GroupMatrix) -> DataFrame:
    """Join each probe to the other families containing its token, then to their matching groups."""
    postings = matrix.holders.withColumn("held_by", F.struct("token", "family"))
    families = postings.select("token", "held_by").distinct()
    is_same_family = F.coalesce(
        F.col("query.family") == F.col("held_by.family"), F.lit(False)
    )
    return (
        matrix.probes.join(families, "token")
        .filter(~is_same_family)
        .join(postings, "held_by")
    )


def _build_matrix(
    sets: DataFrame, percent: int, group_size: int, store: Materializer
) -> _GroupMatrix:
    def select_probes(batches: Batches) -> Batches:
        for batch in batches:
            positions, counts = (list_rows(batch[name]) for name in ("place", "count"))
            probe_tokens = []
            for row, group in enumerate(token_groups.from_column(batch["group"])):
                n_groups = np.ones(len(group.tokens), np.int64)
                n_groups[positions[row]] = counts[row]
                probe_tokens.append(token_groups.probes(group, n_groups, percent))
            probes = pa.array(probe_tokens, pa.list_(pa.int64()))
            yield pa.record_batch({"group_id": batch["group_id"], "probes": probes})

    groups = store(_form_groups(sets, group_size))
    postings = groups.select(
        "group_id", F.posexplode("group.tokens").alias("place", "token")
    )
    shared_tokens = store(postings.groupBy("token").count().filter(F.col("count") > 1))
    shared_postings = store(postings.join(shared_tokens, "token"))

    entries = F.collect_list(F.struct("place", "count")).alias("entries")
    rows = shared_postings.groupBy("group_id").agg(entries)
    rows = rows.select("group_id", "entries.place", "entries.count")
    rows = groups.select("group_id", "group").join(rows, "group_id")
    probes = rows.mapInArrow(select_probes, "group_id long, probes array<long>")

    group_stats = groups.drop("group")
    query = F.struct(*group_stats.columns).alias("query")
    probes = probes.join(group_stats, "group_id").select(
        query, F.explode("probes").alias("token")
    )
    return _GroupMatrix(
        groups, probes, shared_postings.drop("place").join(group_stats, "group_id")
    )


def _form_groups(sets: DataFrame, group_size: int) -> DataFrame:
    """Build the matrix rows by grouping sets by ``family``, or by min-hash where it is null.

    The sort's range partitioning spreads sets with the same family or min-hash across many tasks.
    """

    def iter_groups(batches: Batches) -> Iterator[tuple[int | None, TokenGroup]]:
        members = []
        n_tokens = 0
        group_key = None
        last_id = None
        for batch in batches:
            names = ("family", "doc_id", "n_shingles", "copies")
            columns = (batch[name].to_pylist() for name in names)
            for family, doc_id, size, copies, tokens in zip(
                *columns, list_rows(batch["tokens"])
            ):
                if doc_id == last_id:
                    continue
                key = family, tokens[0] if family is None else None
                is_full = len(members) == group_size or n_tokens >= _TOKENS_PER_GROUP
                if members and (is_full or key != group_key):
                    yield group_key[0], TokenGroup.of(members)
                    members, n_tokens = [], 0
                members.append((doc_id, size, copies, tokens))
                n_tokens = n_tokens + len(tokens)
                group_key = key
                last_id = doc_id
        if members:
            yield group_key[0], TokenGroup.of(members)

    def build_group_batches(batches: Batches) -> Batches:
        sized_groups = (
            ((family, group), len(group.places))
            for family, group in iter_groups(batches)
        )
        for chunk in batch_by_size(sized_groups, _TOKENS_PER_GROUP):
            families, groups = zip(*chunk, strict=True)
            columns = [pa.array(families, pa.int64()), token_groups.to_column(groups)]
            yield pa.record_batch(columns, ["family", "group"])

    sorted_sets = sets.orderBy("family", F.slice("tokens", 1, 4), "doc_id")
    return sorted_sets.mapInArrow(
        build_group_batches, f"family long, group {GROUP_TYPE}"
    ).select(
        F.array_min("group.doc_ids").alias("group_id"),
        F.size("group.places").alias("weight"),
        F.array_min("group.sizes").alias("least_size"),
        F.array_max("group.sizes").alias("greatest_size"),
        "family",
        "group",
    )


def _find_candidate_groups(hits: DataFrame, percent: int) -> DataFrame:
    """Pair each ``query_id`` with the higher-weight, size-compatible groups that its probes hit."""
    has_higher_weight = F.struct("query.weight", "query.group_id") < F.struct(
        "weight", "group_id"
    )
    size_filter = (
        100 * F.col("query.greatest_size") >= percent * F.col("least_size")
    ) & (100 * F.col("greatest_size") >= percent * F.col("query.least_size"))
    hits = hits.filter(has_higher_weight & size_filter)
    return hits.select(F.col("query.group_id").alias("query_id"), "group_id").distinct()


def _verify_candidate_groups(
    groups: DataFrame, hits: DataFrame, percent: int
) -> DataFrame:
    """Compute link summaries within each group and between the candidate pairs in ``hits``."""

    def compare_groups(batches: Batches) -> Batches:
        for batch in batches:
            targets = token_groups.from_column(batch["group"])
            has_queries = "queries" in batch.column_names
            queries = (
                token_groups.from_column(batch["queries"]) if has_queries else targets
            )
            summaries = map(
                partial(token_groups.summarize_links, percent=percent), queries, targets
            )
            columns = np.concatenate(list(summaries)).T.copy()
            yield pa.record_batch(list(columns), ["doc_id", "root", "n_links"])

    queries = groups.select(
        F.col("group_id").alias("query_id"), F.col("group").alias("queries")
    )
    pairs = (
        _find_candidate_groups(hits, percent)
        .join(queries, "query_id")
        .join(groups, "group_id")
    )
    # Spark may split skewed join partitions into many pieces too small to justify a task each.
    pairs = pairs.coalesce(get_task_count(groups.sparkSession))
    intra_group_links = groups.select("group").mapInArrow(compare_groups, _LINK_SCHEMA)
    return intra_group_links.union(
        pairs.select("queries", "group").mapInArrow(compare_groups, _LINK_SCHEMA)
    )
