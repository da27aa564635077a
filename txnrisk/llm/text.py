"""Vectorized byte, word and word-window operations on batches of texts stored as flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txnrisk.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    flag_run_starts,
    count_per_list,
    sliding_uint64,
    mix64,
    counts_to_offsets,
    list_parent_indices,
    concat_ranges,
)

# Word delimiters, for use in regex character classes.
WHITE_SPACE = r"\x20\x09-\x0D"


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes, which delimit words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in A-Z or a-z."""
    lowered = data | 0x20
    return (lowered >= ord("a")) & (lowered <= ord("z"))


class Texts(NamedTuple):
    """A batch of texts stored as one contiguous UTF-8 buffer and the offset of each text."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def column(self) -> pa.BinaryArray:
        """Return the texts as an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        large_array = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        return large_array.cast(pa.binary())

    def ascii_lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(
            self.data | (is_upper.view(np.uint8) * np.uint8(0x20)), self.offsets
        )

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> "Texts":
        """Extract the given byte ranges of ``data`` as separate texts."""
        return Texts(self.data[concat_ranges(starts, sizes)], counts_to_offsets(sizes))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with the given byte ranges of ``data`` removed.

        Ranges must be sorted and disjoint, and must not cross text boundaries.
        """
        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        n_removed_before = counts_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(self.data[keep_mask], self.offsets - n_removed_before)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, in eight-byte chunks."""
    packed = sliding_uint64(data)
    sizes = ends - starts
    hashes = mix64(packed[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_ranges = np.flatnonzero(sizes > 8)
    if len(long_ranges):
        counts = (sizes[long_ranges] - 1) // 8
        range_indices = np.repeat(long_ranges, counts)
        chunk_offsets = 8 * concat_ranges(1, counts)
        masks = LOW_BYTE_MASKS[np.minimum(sizes[range_indices] - chunk_offsets, 8)]
        chunk_hashes = mix64(
            (packed[starts[range_indices] + chunk_offsets] & masks)
            ^ mix64(chunk_offsets)
        )
        hashes[long_ranges] += np.add.reduceat(
            chunk_hashes, counts_to_offsets(counts)[:-1]
        )
    return hashes ^ (sizes.astype(np.uint64) * GOLDEN_GAMMA)


class Words:
    """Whitespace-tokenized texts, with each word's byte range, row and position within its text."""

    def __init__(self, texts: Texts) -> None:
        in_word = ~is_white_space(texts.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        self.texts = texts
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)
        self.rows = list_parent_indices(self.counts)
        self.positions = concat_ranges(0, self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        return hash_byte_ranges(self.texts.data, self.starts, self.ends)

    def starts_window(self, size: int) -> np.ndarray:
        """Return a mask of the words that start a full ``size``-word window within their text."""
        return self.positions + size <= self.counts[self.rows]

    def window_hashes(self, size: int, seed: int = 0) -> np.ndarray:
        """Hash the ``size``-word window starting at each word, truncated at the end of its text."""
        padded_indices = np.arange(len(self.starts)) + self.rows * size
        padded = np.zeros(len(self.starts) + (len(self.counts) + 1) * size, np.uint64)
        padded[padded_indices] = mix64(self.hashes() + np.uint64(seed))
        hashes = padded[:-size].copy()
        for step in range(1, size):
            hashes *= GOLDEN_GAMMA
            hashes += padded[step : step - size]
        return mix64(hashes[padded_indices])


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the list offsets and the sorted, distinct 63-bit shingle hashes of each text.

    A shingle is ``size`` consecutive words with ASCII letters lowercased. A shorter text produces
    a single shingle, and a text with no words produces none.
    """
    words = Words(Texts.of(column).ascii_lower())
    is_shingle = words.starts_window(size) | (words.positions == 0)
    hashes = (words.window_hashes(size)[is_shingle] >> np.uint64(1)).view(np.int64)
    offsets = counts_to_offsets(count_per_list(is_shingle, words.offsets))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:end].sort()
    is_first = flag_run_starts(hashes, words.rows[is_shingle])
    return counts_to_offsets(count_per_list(is_first, offsets)), hashes[is_first]
