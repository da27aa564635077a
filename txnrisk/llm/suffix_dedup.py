"""Exact deduplication of long byte substrings, using a depth-limited radix sort of suffixes.

Suffixes are sorted most significant digit first, on their first ``depth`` bytes only. A suffix is
pruned as soon as it is the only one in its bucket, so the groups remaining at full depth are
exactly the duplicate windows.

The leading digit, which partitions suffixes across tasks, is a minimizer signature: the minimum
hash of any n-gram in the window. Identical windows have the same signature, just as they have the
same prefix. Unlike a prefix, a signature is shared by a long run of adjacent suffixes, which can be
shuffled as one row with a single copy of their bytes. All remaining digits are the raw bytes, so
hash collisions cannot cause false matches.

A bucket that is too large for one task is salted into partitions that are sorted separately. Each
partition emits one suffix per distinct window, and the next round repartitions those suffixes by
the signature of a longer n-gram.
"""

import itertools
import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.cluster import get_task_count
from txnrisk.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    flag_run_starts,
    sliding_uint64,
    list_column,
    merge_spans,
    mix64,
    counts_to_offsets,
    list_parent_indices,
    concat_ranges,
    iter_row_slices,
    struct_column,
)
from txnrisk.llm.frames import select_texts_with_id, apply_in_slices, join_doc_results
from txnrisk.llm.text import Texts
from txnrisk.sources.scratch import Materializer, stored, working_tables

# Signature n-gram length for each round, as a fraction of the depth.
_GRAM_FRACTIONS = (1 / 3, 2 / 3, 11 / 12, 1)
_SIGNATURE_SLICE_BYTES = 2**15
_BIN_BYTES = 2**18

# A run is ``n_suffixes`` consecutive suffixes beginning at byte ``start``. Only a periodic run can
# contain duplicates within itself.
_RUN_SCHEMA = (
    "doc_id long, start long, n_suffixes long, signature long, periodic boolean"
)
_RESULT_TYPE = (
    "struct<n_bytes:long, n_removed:long, removed_spans:array<struct<start:long, end:long>>, "
    "kept_bytes:binary>"
)


def remove_repeated_bytes(
    docs: DataFrame, depth: int = 400, partition_size: int = 2**16
) -> DataFrame:
    """Remove every window of ``depth`` bytes that also occurs elsewhere in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. ``partition_size`` is the number of suffixes from one
    bucket that are sorted together; it does not affect the result.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal half-open byte ranges) and
    ``kept_bytes``, which is binary because a removed span may split a multi-byte character.

    Texts shorter than the depth are unchanged, and null texts become empty. Rows with a null id are
    excluded from matching. Duplicate rows count as duplicates like any other, and when rows share
    an id, ranges matched in any of them are removed from all of them.
    """
    if depth < 1 or partition_size < 2:
        raise ValueError("the depth must be at least 1 and the part size at least 2")
    texts = select_texts_with_id(docs)
    with working_tables(docs.sparkSession) as materialize:
        runs = materialize(
            texts.mapInArrow(partial(_generate_initial_runs, depth=depth), _RUN_SCHEMA)
        )
        duplicate_dfs = [runs.select("doc_id", "start", "n_suffixes").limit(0)]
        for round_index in itertools.count():
            candidate_runs, n_bytes = _filter_candidate_runs(
                runs, depth, partition_size, materialize
            )
            if not n_bytes:
                break
            if round_index == 0:
                candidate_runs = _with_run_bytes(candidate_runs, texts, depth)
            round_result = materialize(
                _sort_buckets(candidate_runs, n_bytes, depth, round_index)
            )
            is_duplicate = F.col("signature").isNull()
            duplicate_dfs.append(
                round_result.filter(is_duplicate).select(*duplicate_dfs[0].columns)
            )
            runs = round_result.filter(~is_duplicate)

        span = F.struct("start", (F.col("start") + _run_bytes(depth)).alias("end"))
        by_document = reduce(DataFrame.union, duplicate_dfs).groupBy("doc_id")
        duplicate_spans = stored(by_document.agg(F.collect_set(span).alias("spans")))

    def remove_matches(matches: Column) -> Column:
        return apply_in_slices(_remove_spans, _RESULT_TYPE, "text", matches["spans"])

    return join_doc_results(docs, duplicate_spans, remove_matches)


def _run_bytes(depth: int) -> Column:
    return F.col("n_suffixes") + (depth - 1)


def _filter_candidate_runs(
    runs: DataFrame, depth: int, partition_size: int, materialize: Materializer
) -> tuple[DataFrame, int]:
    """Return runs whose bucket may contain duplicates, with partition keys, and their total bytes."""
    buckets = runs.groupBy("signature").agg(
        F.ceil(F.sum("n_suffixes") / partition_size).alias("n_parts"),
        F.sum(_run_bytes(depth)).alias("n_bytes"),
        ((F.count("*") > 1) | F.bool_or("periodic")).alias("is_open"),
    )
    buckets = materialize(buckets.filter("is_open"))
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("n_parts"))
    partition_cols = {
        "part": F.xxhash64("signature", salt),
        "divided": F.col("n_parts") > 1,
    }
    candidate_runs = runs.join(
        buckets.select("signature", "n_parts"), "signature"
    ).withColumns(partition_cols)
    (n_bytes,) = buckets.agg(F.sum("n_bytes")).first()
    return candidate_runs.drop("signature", "periodic", "n_parts"), n_bytes


def _with_run_bytes(runs: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
    """Add a ``bytes`` column with the content of each run, reading each text once."""
    fields = [name for name in runs.columns if name != "doc_id"]
    by_document = runs.groupBy("doc_id").agg(
        F.collect_set(F.struct(*fields)).alias("runs")
    )
    joined = texts.join(by_document, "doc_id")
    exploded = joined.select("doc_id", F.col("text").cast("binary"), F.inline("runs"))
    substring = F.col("text").substr(F.col("start") + 1, _run_bytes(depth))
    runs_with_bytes = exploded.select("doc_id", *fields, substring.alias("bytes"))
    return runs_with_bytes.filter(F.length("bytes") == _run_bytes(depth))


def _sort_buckets(
    runs: DataFrame, n_bytes: int, depth: int, round_index: int
) -> DataFrame:
    """Return duplicate runs (null signature) and runs for the next round (non-null signature)."""

    def sort_group(table: pa.Table) -> pa.Table:
        return _sort_bin(table, depth, round_index)

    n_bins = max(4 * get_task_count(runs.sparkSession), n_bytes // _BIN_BYTES)
    binned = runs.withColumn("part", F.pmod("part", F.lit(n_bins)))
    return binned.groupBy("part").applyInArrow(
        sort_group, f"{_RUN_SCHEMA}, bytes binary"
    )


def radix_sort(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes that share a ``depth``-byte prefix, and a mask of group starts.

    Each pass uses an eight-byte digit and reorders only the groups that differ on that digit.
    """
    packed = sliding_uint64(data).byteswap()
    suffixes, is_first = suffixes.copy(), np.arange(len(suffixes)) == 0
    for offset in range(0, depth, 8):
        digits = packed[offset:].take(suffixes)
        if depth - offset < 8:
            digits >>= np.uint64(8 * (8 - depth + offset))
        splits = flag_run_starts(digits) & ~is_first
        if splits.any():
            bounds = np.append(np.flatnonzero(is_first), len(suffixes))
            groups = np.searchsorted(bounds, np.flatnonzero(splits)) - 1
            groups = groups[flag_run_starts(groups)]
            sizes = bounds[groups + 1] - bounds[groups]
            indices = concat_ranges(bounds[groups], sizes)
            order = indices[np.lexsort((digits[indices], list_parent_indices(sizes)))]
            suffixes[indices] = suffixes[order]
            is_first[indices] |= flag_run_starts(digits[order])
        is_singleton = is_first & np.append(is_first[1:], True)
        if is_singleton.any():
            suffixes = suffixes[~is_singleton]
            is_first = is_first[~is_singleton]
    return suffixes, is_first


def _sort_bin(runs: pa.Table, depth: int, round_index: int) -> pa.Table:
    texts = Texts.of(runs["bytes"].combine_chunks())
    doc_ids, starts, counts, is_salted = (
        runs[name].to_numpy() for name in ("doc_id", "start", "n_suffixes", "divided")
    )
    duplicate_suffixes, is_first = radix_sort(
        texts.data, concat_ranges(texts.offsets[:-1], counts), depth
    )

    def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the buffer offset, length, document id and document offset of each flagged range."""
        flat_starts, flat_ends = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        splits = texts.offsets[1:-1][
            mask[texts.offsets[1:-1]] & mask[texts.offsets[1:-1] - 1]
        ]
        flat_starts = np.sort(np.append(flat_starts, splits))
        flat_ends = np.sort(np.append(flat_ends, splits))
        rows = np.searchsorted(texts.offsets, flat_starts, "right") - 1
        return (
            flat_starts,
            flat_ends - flat_starts,
            doc_ids[rows],
            starts[rows] + flat_starts - texts.offsets[rows],
        )

    is_duplicate, is_pending = np.zeros((2, len(texts.data)), bool)
    is_duplicate[duplicate_suffixes] = True
    _, sizes, range_doc_ids, doc_offsets = mask_to_ranges(is_duplicate)
    duplicate_runs = pa.table(
        {"doc_id": range_doc_ids, "start": doc_offsets, "n_suffixes": sizes}
    )

    is_pending[concat_ranges(texts.offsets[:-1][is_salted], counts[is_salted])] = True
    is_pending[duplicate_suffixes[~is_first]] = False
    flat_starts, sizes, range_doc_ids, doc_offsets = mask_to_ranges(is_pending)
    pending_texts = texts.excerpts(flat_starts, sizes + depth - 1)
    pending_runs, flat_starts = _split_into_runs(
        pending_texts, range_doc_ids, doc_offsets, depth, round_index + 1
    )
    substrings = pending_texts.excerpts(
        flat_starts, pending_runs["n_suffixes"].to_numpy() + depth - 1
    )
    pending_runs = pending_runs.append_column("bytes", substrings.column())
    return pa.concat_tables([pending_runs, duplicate_runs], promote_options="default")


def _generate_initial_runs(batches, depth: int):
    """Yield the runs of full documents, hashing long texts in overlapping chunks to bound memory."""
    step = 8 * _SIGNATURE_SLICE_BYTES
    for batch in batches:
        tables = []
        for rows in iter_row_slices(batch["text"], _SIGNATURE_SLICE_BYTES):
            texts = Texts.of(batch["text"][rows])
            doc_ids = batch["doc_id"][rows].to_numpy()
            for chunk_start in range(0, len(texts.data), step):
                data = texts.data[chunk_start : chunk_start + step + depth - 1]
                chunk = Texts(data, np.clip(texts.offsets - chunk_start, 0, len(data)))
                starts = np.maximum(chunk_start - texts.offsets[:-1], 0)
                tables.append(_split_into_runs(chunk, doc_ids, starts, depth, 0)[0])
        if tables:
            yield from pa.concat_tables(tables).combine_chunks().to_batches()


def _split_into_runs(
    texts: Texts, doc_ids: np.ndarray, starts: np.ndarray, depth: int, round_index: int
) -> tuple[pa.Table, np.ndarray]:
    """Split texts into runs of equal signature, and return the runs and their buffer offsets.

    ``starts`` holds the offset of each text within its source document.
    """
    signatures, periodic_windows = _compute_signatures(texts.data, depth, round_index)
    is_boundary = np.append(flag_run_starts(signatures), True)
    is_boundary[np.minimum(texts.offsets, len(signatures))] = True
    is_boundary[np.maximum(texts.offsets[1:] - depth + 1, 0)] = True
    # Periodic text has a constant signature, so split it at regular intervals to bound run length.
    grid = np.arange(depth, len(signatures), depth)
    is_boundary[grid[signatures[grid] == signatures[grid - depth]]] = True

    bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    has_full_window = bounds[:-1] + depth <= texts.offsets[rows + 1]
    flat_starts = bounds[:-1][has_full_window]
    rows = rows[has_full_window]
    runs = {
        "doc_id": doc_ids[rows],
        "start": starts[rows] + flat_starts - texts.offsets[rows],
        "n_suffixes": np.diff(bounds)[has_full_window],
        "signature": signatures[flat_starts].view(np.int64),
        "periodic": (np.diff(np.searchsorted(periodic_windows, bounds)) > 0)[
            has_full_window
        ],
    }
    return pa.table(runs), flat_starts


def _compute_signatures(
    data: np.ndarray, depth: int, round_index: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return window signatures and the windows whose last n-gram repeats the current minimizer."""
    gram_size = math.ceil(
        depth * _GRAM_FRACTIONS[min(round_index, len(_GRAM_FRACTIONS) - 1)]
    )
    prefix_size = min(gram_size, 8)
    packed = (
        sliding_uint64(data)[: max(len(data) - prefix_size + 1, 0)]
        & LOW_BYTE_MASKS[prefix_size]
    )
    gram_hashes = mix64(packed + np.uint64(round_index))
    for shift in _doubling_steps(prefix_size, gram_size):
        gram_hashes = (
            gram_hashes[:-shift] * (GOLDEN_GAMMA + np.uint64(2 * shift))
        ) ^ gram_hashes[shift:]

    signatures = gram_hashes
    for shift in _doubling_steps(gram_size, depth, first=1):
        signatures = np.minimum(signatures[:-shift], signatures[shift:])
    min_at_end = np.flatnonzero(gram_hashes[depth - gram_size :] == signatures)
    return (
        signatures,
        min_at_end[
            (min_at_end > 0) & (signatures[min_at_end] == signatures[min_at_end - 1])
        ],
    )


def _doubling_steps(size: int, target: int, first: int | None = None):
    """Yield doubling increments that grow ``size`` to ``target``, capping the last one to fit."""
    step = first or size
    while size < target:
        yield min(step, target - size)
        size, step = size + step, 2 * step


def _remove_spans(column: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    texts = Texts.of(column)
    sizes = np.diff(texts.offsets)
    rows = list_parent_indices(spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    ends = np.minimum(ends, sizes[rows])

    # Leave a one-byte gap between texts so that spans from adjacent texts are not merged.
    base_offsets = texts.offsets + np.arange(len(texts.offsets))
    is_valid = starts < ends
    starts, ends = merge_spans(
        (base_offsets[rows] + starts)[is_valid], (base_offsets[rows] + ends)[is_valid]
    )
    span_offsets = np.searchsorted(starts, base_offsets)
    rows = list_parent_indices(np.diff(span_offsets))
    merged = struct_column(
        start=starts - base_offsets[rows], end=ends - base_offsets[rows]
    )
    return struct_column(
        n_bytes=sizes,
        n_removed=np.diff(counts_to_offsets(ends - starts)[span_offsets]),
        removed_spans=list_column(span_offsets, merged),
        kept_bytes=texts.without(starts - rows, ends - rows).column(),
    )
