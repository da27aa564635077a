"""Find the positions in each document whose hash also occurs in another document.

There is about one hash per word, too many to shuffle as individual rows. Records are shuffled in
compressed batches (packs) to fixed-size buckets and compared there. The matches are then shuffled
back by document id.

- Each map task first matches records within a block. For each hash, only the block's earliest
  document still needs the bucket-level comparison. The other records are already resolved and are
  salted across buckets, so a frequent hash does not cause skew.
- A block is split into at most ``fan_out`` packs. With more buckets than that, the shuffle runs in
  multiple stages, so packs stay large regardless of corpus size.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from txnrisk.llm.arrays import (
    flag_run_starts,
    list_column,
    batch_by_size,
    mix64,
    iter_row_slices,
)
from txnrisk.llm.frames import release_memory

BUCKET_RECORDS = 2**19

_RECORD_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("bucket", "<u4"),
        ("matched", "?"),
    ]
)
_PACK_SCHEMA = "address long, pack binary"


class Occurrences(NamedTuple):
    """Hashes with the document ids and positions where they occur.

    Two occurrences match if their ``hashes`` map to the same bucket and their ``keys`` are equal.
    Collisions affect one in 10^4 occurrences with 32-bit keys and one in 10^13 with 64-bit keys.
    """

    hashes: np.ndarray
    keys: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray

    @classmethod
    def coarse(cls, hashes: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray):
        """Build occurrences with 32-bit keys, for candidates that are verified later."""
        hashes = hashes.view(np.uint64)
        return cls(
            hashes >> np.uint64(32), hashes.astype(np.uint32), doc_ids, positions
        )


class Buckets(NamedTuple):
    """The bucket count and the maximum fan-out of a block in one shuffle stage."""

    count: int
    fan_out: int = 2**13

    @classmethod
    def for_records(cls, n_records: int) -> "Buckets":
        """Use the fewest buckets that fit ``n_records``; more would only make the packs smaller."""
        return cls(max(1, math.ceil(n_records / BUCKET_RECORDS)))

    def strides(self) -> list[int]:
        """Return the width of the bucket range that a record is routed to in each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.count:
            strides.insert(0, strides[0] * self.fan_out)
        return strides


def find_matched_positions(
    docs: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], Occurrences],
    buckets: Buckets,
    *,
    earlier_only: bool = False,
) -> DataFrame:
    """Return each ``doc_id`` with the sorted ``positions`` whose hash occurs in another document.

    ``extract_fn`` returns the occurrences in a batch of ``docs``. With ``earlier_only``, the other
    document must have a smaller id. Documents without a match are omitted.
    """
    first_stride, *later_strides = buckets.strides()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_record_blocks(batches, extract_fn, buckets.count):
            is_resolved = _mark_matches(block, earlier_only)
            resolved = block[is_resolved]
            salts = mix64(mix64(resolved["doc_id"]) + resolved["key"])
            block["bucket"][is_resolved] = salts % np.uint64(buckets.count)
            block["key"][is_resolved] = 0
            yield from _pack(block, first_stride).to_batches()
        release_memory()

    def match_bucket(packs: pa.Table) -> pa.Table:
        records = _unpack(packs)
        _mark_matches(records, earlier_only)
        matches = records[records["matched"]]
        matches["bucket"] = mix64(matches["doc_id"]) % np.uint64(buckets.count)
        matches["key"] = 0
        return _pack(matches, first_stride)

    def shuffle_and_reduce(
        packs: DataFrame, reduce_fn: Callable, schema: str
    ) -> DataFrame:
        for stride in later_strides:
            packs = packs.groupBy("address").applyInArrow(
                _make_repacker(stride), _PACK_SCHEMA
            )
        return packs.groupBy("address").applyInArrow(reduce_fn, schema)

    # Block boundaries determine which records are resolved, so retries must build the same blocks.
    record_packs = docs.sortWithinPartitions("doc_id").mapInArrow(
        pack_partition, _PACK_SCHEMA
    )
    match_packs = shuffle_and_reduce(record_packs, match_bucket, _PACK_SCHEMA)
    return shuffle_and_reduce(
        match_packs, _positions_by_document, "doc_id long, positions array<int>"
    )


def _iter_record_blocks(
    batches: Iterator, extract_fn: Callable, n_buckets: int
) -> Iterator[np.ndarray]:
    """Iterate over a partition's occurrences in arrays of about ``BUCKET_RECORDS`` records."""

    def to_records(occurrences: Occurrences) -> tuple[np.ndarray, int]:
        records = np.zeros(len(occurrences.keys), _RECORD_DTYPE)
        records["key"], records["doc_id"] = occurrences.keys, occurrences.doc_ids
        records["position"] = occurrences.positions
        records["bucket"] = occurrences.hashes % np.uint64(n_buckets)
        return records, len(records)

    occurrences = (
        extract_fn(batch[rows])
        for batch in batches
        for rows in iter_row_slices(batch["text"])
    )
    return map(
        np.concatenate, batch_by_size(map(to_records, occurrences), BUCKET_RECORDS)
    )


def _mark_matches(records: np.ndarray, earlier_only: bool) -> np.ndarray:
    """Set ``matched`` in place and return a mask of the records that match an earlier document."""
    keys = records["key"] ^ (records["bucket"].astype(np.uint64) << np.uint64(32))
    order = np.argsort(keys)
    is_first = flag_run_starts(keys[order])
    is_duplicate = ~(is_first & np.roll(is_first, -1))
    order = order[is_duplicate]
    is_first = is_first[is_duplicate]

    doc_ids = records["doc_id"][order]
    group_starts = np.flatnonzero(is_first)
    group_ids = is_first.cumsum() - 1
    has_earlier = doc_ids > np.minimum.reduceat(doc_ids, group_starts)[group_ids]
    has_later = doc_ids < np.maximum.reduceat(doc_ids, group_starts)[group_ids]
    records["matched"][
        order[has_earlier if earlier_only else has_earlier | has_later]
    ] = True
    matches_earlier_doc = np.zeros(len(records), bool)
    matches_earlier_doc[order[has_earlier]] = True
    return matches_earlier_doc


def _pack(records: np.ndarray, stride: int) -> pa.Table:
    """Build one compressed pack per range of ``stride`` buckets, addressed to a bucket in it."""
    salt = int(mix64(records["doc_id"] + records["position"]).sum()) % stride
    range_ids = records["bucket"].astype(np.int64) // stride
    order = np.sort((range_ids << 32) | np.arange(len(records)))
    range_ids, order = order >> 32, order & 0xFFFFFFFF
    rows = (
        records.view(np.uint8).reshape(-1, _RECORD_DTYPE.itemsize).take(order, axis=0)
    )

    # Transposed into byte planes, a pack's ids and positions are nearly constant and compress well.
    pack_starts = np.flatnonzero(flag_run_starts(range_ids))
    compressor = zstandard.ZstdCompressor(level=1)
    packs = [
        compressor.compress(part.T.tobytes())
        for part in np.split(rows, pack_starts)[1:]
    ]
    addresses = range_ids[pack_starts] * stride + salt
    return pa.table({"address": addresses, "pack": pa.array(packs, pa.binary())})


def _unpack(packs: pa.Table) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    planes = [
        np.frombuffer(decompressor.decompress(pack), np.uint8).reshape(
            _RECORD_DTYPE.itemsize, -1
        )
        for pack in packs["pack"].to_pylist()
    ]
    rows = np.empty(
        (sum(plane.shape[1] for plane in planes), _RECORD_DTYPE.itemsize), np.uint8
    )
    return (
        np.concatenate([plane.T for plane in planes], out=rows)
        .view(_RECORD_DTYPE)
        .ravel()
    )


def _make_repacker(stride: int) -> Callable[[pa.Table], pa.Table]:
    def repack(packs: pa.Table) -> pa.Table:
        return _pack(_unpack(packs), stride)

    return repack


def _positions_by_document(packs: pa.Table) -> pa.Table:
    records = _unpack(packs)
    doc_ids, doc_indices = np.unique(records["doc_id"], return_inverse=True)
    sort_keys = np.sort((doc_indices << 32) | records["position"])
    sort_keys = sort_keys[flag_run_starts(sort_keys)]
    offsets = np.searchsorted(sort_keys >> 32, np.arange(len(doc_ids) + 1))
    return pa.table(
        {
            "doc_id": doc_ids,
            "positions": list_column(offsets, sort_keys.astype(np.int32)),
        }
    )
