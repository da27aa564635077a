"""Substring deduplication of word sequences across documents, using difference-cover anchors.

A difference cover is a set of residues whose pairwise differences produce every residue modulo a
period. For any two positions, there is therefore a shift smaller than the period that moves both
into the cover. Anchors are the n-grams of ``window - period + 1`` words that start at cover
positions, so two identical windows contain the same anchor at the same offset, regardless of their
alignment within their documents.

Only anchors are hashed across the corpus. Anchors found in multiple documents are then extended
left and right into every full window that contains them. All occurrences of an anchor are extended
and compared together by hash: pairwise comparison would be quadratic for a common passage, and
comparing only against the first occurrence would miss matches among the others.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.arrays import (
    list_column,
    merge_spans,
    counts_to_offsets,
    list_parent_indices,
    concat_ranges,
    struct_column,
)
from txnrisk.llm.frames import select_texts_with_id, apply_in_slices, join_doc_results
from txnrisk.llm.occurrences import Buckets, Occurrences, find_matched_positions
from txnrisk.llm.text import Texts, Words
from txnrisk.sources.scratch import stored

_BYTES_PER_WORD = 5
_RESULT_TYPE = (
    "struct<n_words:long, n_removed:long, removed_spans:array<struct<start:long, end:long>>, "
    "kept_text:string>"
)


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, period: int = 7
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in an earlier document.

    Earlier means a smaller ``doc_id``. Words are compared without normalization, against the
    original input rather than the deduplicated text. A larger ``period`` produces fewer, less
    selective anchors but does not change the result.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (half-open ranges of zero-based word indices)
    and ``kept_text``, the text without the removed words and their trailing whitespace.

    Texts shorter than the window are unchanged, and null texts become empty. Rows with a null id
    are excluded from matching. Rows that share an id are treated as one document: they are not
    matched against each other, and positions matched in any of them are removed from all of them.
    """
    if not 1 <= period <= window:
        raise ValueError("the period must lie between 1 and the window")
    texts = select_texts_with_id(docs)
    n_words = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    n_anchors = n_words * len(difference_cover(period)) // period

    shared_anchors = find_matched_positions(
        texts,
        partial(_find_anchors, window=window, period=period),
        Buckets.for_records(n_anchors),
    )
    repeated_windows = find_matched_positions(
        texts.join(shared_anchors, "doc_id"),
        partial(_extend_anchors, window=window, period=period),
        Buckets.for_records(n_words),
        earlier_only=True,
    )

    def remove_matches(matches: Column) -> Column:
        return apply_in_slices(
            partial(_remove_matched_windows, window=window),
            _RESULT_TYPE,
            "text",
            matches["positions"],
        )

    return join_doc_results(docs, stored(repeated_windows), remove_matches)


def difference_cover(period: int) -> list[int]:
    """Return a small difference cover modulo ``period``, such as 0, 1 and 3 modulo 7.

    The first ``step`` integers and every ``step``-th integer after them produce all differences up
    to half the period. Negating those differences covers the other half.
    """
    half = period // 2
    candidates = (
        {
            value % period
            for value in (*range(step), *range(2 * step - 1, half + step, step))
        }
        for step in range(1, math.isqrt(period) + 2)
    )
    return sorted(min(candidates, key=len))


def _find_anchors(docs: pa.RecordBatch, window: int, period: int) -> Occurrences:
    words = Words(Texts.of(docs["text"]))
    anchor_size = window - period + 1
    in_cover = np.isin(np.arange(period), difference_cover(period))
    anchors = np.flatnonzero(
        in_cover[words.positions % period] & words.starts_window(anchor_size)
    )
    doc_ids = docs["doc_id"].to_numpy()[words.rows[anchors]]
    return Occurrences.coarse(
        words.window_hashes(anchor_size)[anchors], doc_ids, words.positions[anchors]
    )


def _extend_anchors(docs: pa.RecordBatch, window: int, period: int) -> Occurrences:
    """Extend shared anchors into full windows, adding ``period - 1`` words across both sides."""
    words = Words(Texts.of(docs["text"]))
    anchors = _to_flat_word_indices(words, docs["positions"])
    max_left_shift = np.minimum(words.positions[anchors], period - 1)
    starts, ends = merge_spans(anchors - max_left_shift, anchors + 1)
    window_starts = concat_ranges(starts, ends - starts)
    window_starts = window_starts[words.starts_window(window)[window_starts]]
    hashes, keys = (words.window_hashes(window, seed)[window_starts] for seed in (1, 2))
    doc_ids = docs["doc_id"].to_numpy()[words.rows[window_starts]]
    return Occurrences(hashes, keys, doc_ids, words.positions[window_starts])


def _to_flat_word_indices(words: Words, positions: pa.ListArray) -> np.ndarray:
    """Convert per-text word positions to indices into the flat word arrays."""
    rows = list_parent_indices(positions.value_lengths().fill_null(0).to_numpy())
    positions = positions.flatten().to_numpy()
    return (words.offsets[rows] + positions)[positions < words.counts[rows]]


def _remove_matched_windows(
    column: pa.Array, positions: pa.ListArray, window: int
) -> pa.StructArray:
    texts = Texts.of(column)
    words = Words(texts)
    starts = _to_flat_word_indices(words, positions)
    rows = words.rows[starts]

    # Offset by the row index so that spans from adjacent texts are not merged.
    ends = np.minimum(starts + window, words.offsets[rows + 1])
    starts, ends = merge_spans(starts + rows, ends + rows)
    span_offsets = np.searchsorted(
        starts, words.offsets + np.arange(len(words.offsets))
    )
    rows = list_parent_indices(np.diff(span_offsets))
    starts, ends = starts - rows, ends - rows

    next_word_starts = np.append(words.starts, len(texts.data))[ends]
    deduped = texts.without(
        words.starts[starts], np.minimum(next_word_starts, texts.offsets[rows + 1])
    )
    spans = struct_column(
        start=starts - words.offsets[rows], end=ends - words.offsets[rows]
    )
    return struct_column(
        n_words=words.counts,
        n_removed=np.diff(counts_to_offsets(ends - starts)[span_offsets]),
        removed_spans=list_column(span_offsets, spans),
        kept_text=deduped.column().view(pa.string()),
    )
