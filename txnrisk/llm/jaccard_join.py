"""Exact Jaccard similarity self-join on word shingles using a token-group matrix.

The index follows Li, Yu and Koudas, "LES3" (2021), with shingles as tokens and min-hashes instead
of learned partitioning:

1. Deduplicate identical shingle sets. Prune sets with too many tokens that occur nowhere else,
   since they cannot match any other set.
2. Sort the remaining sets by min-hash and split them into groups of bounded size. The matrix stores
   the union of each group's tokens.
3. Generate candidate groups by probing the sparse matrix with each set's rarest tokens, so that
   frequent tokens do not pair unrelated groups.
4. Use a set's overlap with a group's union as an upper bound on its similarity to each member.
   Compute exact similarities only when that bound reaches the threshold.

Tasks emit links as a spanning forest with counts, never as individual pairs.
"""

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import (
    list_column,
    counts_to_offsets,
    concat_ranges,
    struct_column,
)
from txnrisk.llm.components import connected_components
from txnrisk.llm.frames import select_texts_with_id, apply_in_slices, join_doc_results
from txnrisk.llm.group_matrix import all_links, spanning_links
from txnrisk.llm.occurrences import Buckets, Occurrences, find_matched_positions
from txnrisk.llm.text import shingle_sets
from txnrisk.sources.scratch import Materializer, stored, working_tables


def link_similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    group_size: int = 512,
    *,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    ASCII case is ignored. A text with fewer than ``shingle_words`` words is a single shingle.
    ``group_size`` limits the number of sets per group and does not affect the result.

    Adds ``n_shingles``, ``component_id`` (the lowest id in the document's connected component) and
    ``n_links`` (the number of other directly linked documents, including exact duplicates).
    Counting takes time quadratic in the number of distinct near duplicates in a cluster. With
    ``count_links=False``, ``n_links`` is omitted and links within large components are skipped.

    Texts that are null or have no words have no shingles or links. Rows with a null id are excluded
    from matching and get null results. Rows with the same id are treated as one document and get
    the same result; if their texts differ, the text with the smallest hash is used.
    """
    if shingle_words < 1 or group_size < 1 or not 0 < percent <= 100:
        raise ValueError(
            "the sizes must be positive, and the percentage above 0 and up to 100"
        )
    texts = select_texts_with_id(docs).withColumn("version", F.xxhash64("text"))
    with working_tables(docs.sparkSession) as store:
        doc_digests = store(_compute_set_digests(texts, shingle_words))
        distinct_sets = store(_deduplicate_sets(doc_digests))
        sets = store(
            _filter_candidate_sets(texts, distinct_sets, shingle_words, percent)
        )
        links = (all_links if count_links else spanning_links)(
            sets, percent, group_size, store
        )
        roots = connected_components(links.select("doc_id", "root"), store)
        results = stored(
            _build_document_results(doc_digests, distinct_sets, links, roots)
        )
    results = results if count_links else results.drop("n_links")
    return join_doc_results(docs, results, lambda row: row.dropFields("doc_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the lowest id in each component from ``link_similar_documents``.

    The columns are unchanged. Texts with no words and rows with a null id are all kept. Rows with
    the same id are deduplicated deterministically.
    """
    texts = select_texts_with_id(docs)
    linked = link_similar_documents(texts, shingle_words, percent, count_links=False)
    duplicate_ids = linked.filter(F.col("component_id") != F.col("doc_id")).select(
        "doc_id"
    )
    has_id = F.col("doc_id").isNotNull()
    canonical = F.min_by(F.struct("*"), F.xxhash64("text")).alias("row")
    deduplicated = (
        docs.filter(has_id)
        .groupBy("doc_id")
        .agg(canonical)
        .join(duplicate_ids, "doc_id", "left_anti")
    )
    return deduplicated.select("row.*").union(docs.filter(~has_id))


def _compute_set_digests(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the size and 128-bit digest of the shingle set for each ``doc_id``."""

    def compute_digests(column: pa.Array) -> pa.StructArray:
        offsets, tokens = shingle_sets(column, shingle_words)
        sets = np.split(tokens, offsets[1:-1])
        digests = pa.array(
            [blake2b(token_set, digest_size=16).digest() for token_set in sets],
            pa.binary(),
        )
        return struct_column(n_shingles=np.diff(offsets), digest=digests)

    summary = apply_in_slices(
        compute_digests, "struct<n_shingles:long, digest:binary>", "text"
    )
    summaries = texts.select("doc_id", "version", summary.alias("set"))
    canonical = F.min(F.struct("version", "set.n_shingles", "set.digest")).alias(
        "first"
    )
    return summaries.groupBy("doc_id").agg(canonical).select("doc_id", "first.*")


def _deduplicate_sets(doc_digests: DataFrame) -> DataFrame:
    """Deduplicate non-empty sets by digest, keeping the lowest ``doc_id`` and a document count."""
    canonical = F.min(F.struct("doc_id", "version", "n_shingles")).alias("first")
    by_digest = doc_digests.filter(F.col("n_shingles") > 0).groupBy("digest")
    return by_digest.agg(canonical, F.count("*").alias("copies")).select(
        "digest", "copies", "first.*"
    )


def _filter_candidate_sets(
    texts: DataFrame, distinct_sets: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Return the sets with enough shared tokens to reach the threshold, along with those tokens."""

    def extract_occurrences(batch: pa.RecordBatch) -> Occurrences:
        offsets, tokens = shingle_sets(batch["text"], shingle_words)
        sizes = np.diff(offsets)
        return Occurrences.coarse(
            tokens, batch["doc_id"].to_numpy().repeat(sizes), concat_ranges(0, sizes)
        )

    def gather_tokens(column: pa.Array, positions: pa.ListArray) -> pa.ListArray:
        offsets, tokens = shingle_sets(column, shingle_words)
        counts = positions.value_lengths().to_numpy()
        indices = offsets[:-1].repeat(counts) + positions.flatten().to_numpy()
        return list_column(counts_to_offsets(counts), tokens[indices])

    join_keys = ["doc_id", "version"]
    (n_tokens,) = distinct_sets.agg(F.sum("n_shingles")).first()
    buckets = Buckets.for_records(n_tokens or 0)
    shared_positions = find_matched_positions(
        texts.join(distinct_sets, join_keys, "left_semi"), extract_occurrences, buckets
    )
    meets_threshold = 100 * F.size("positions").cast("long") >= percent * F.col(
        "n_shingles"
    )
    candidates = texts.join(
        distinct_sets.join(shared_positions, "doc_id").filter(meets_threshold),
        join_keys,
    )
    tokens = apply_in_slices(gather_tokens, "array<long>", "text", "positions")
    return candidates.select("doc_id", "n_shingles", "copies", tokens.alias("tokens"))


def _build_document_results(
    doc_digests: DataFrame, distinct_sets: DataFrame, links: DataFrame, roots: DataFrame
) -> DataFrame:
    def zero_if_null(count: Column | str) -> Column:
        return F.coalesce(count, F.lit(0))

    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    sets = distinct_sets.join(link_counts, "doc_id", "left")
    sets = sets.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(
        "digest",
        F.coalesce("root", "doc_id").alias("root"),
        (zero_if_null("n_links") + F.col("copies") - 1).alias("n_links"),
    )
    return doc_digests.join(sets, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        zero_if_null("n_links").alias("n_links"),
    )
