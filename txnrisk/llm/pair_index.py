"""Apply byte-pair merges to a batch of words using an index of pair occurrences."""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np

from txnrisk.llm.arrays import flag_run_starts, count_per_list

_NULL_INDEX = -1


class Merges:
    """A tokenizer's ranked merges, stored as arrays of token ids."""

    def __init__(
        self, pairs: Sequence[Sequence[str]], vocabulary: Mapping[str, int]
    ) -> None:
        ids = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left_ids, right_ids, self._results = np.array(ids, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(ids))

        creation_rank = np.full(max(vocabulary.values()) + 1, _NULL_INDEX)
        np.maximum.at(creation_rank, self._results, ranks)
        if (
            np.maximum(creation_rank[left_ids], creation_rank[right_ids]) >= ranks
        ).any():
            raise ValueError(
                "every merge must rank after the merges that make its two tokens"
            )

        keys = left_ids << 32 | right_ids
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NULL_INDEX)

    def ranks_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or a negative value if it has none."""
        keys = left_ids.astype(np.int64) << 32 | right_ids
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NULL_INDEX)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to concatenated words and return the token ids and per-word counts.

        Only ranks that occur are processed, each in one vectorized pass over all its positions.
        """
        index = _PairIndex(self, symbols, offsets)
        while index.active_ranks:
            rank = heapq.heappop(index.active_ranks)
            index.merge(rank, self._results[rank])
        is_valid = index.symbols[:-1] != _NULL_INDEX
        return index.symbols[:-1][is_valid], count_per_list(is_valid, offsets)


class _PairIndex:
    """Words as doubly linked lists of symbols, with an index from merge rank to pair positions.

    Position lists are append-only. An entry is skipped as stale once ``rank_at`` has changed for
    its position. The last slot of each array is a sentinel for the missing neighbour at either end
    of a word.
    """

    def __init__(
        self, merges: Merges, symbols: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.merges = merges
        self.symbols = np.append(symbols, _NULL_INDEX).astype(np.int32)
        slots = np.arange(len(self.symbols), dtype=np.int32)
        self.following = slots + 1
        self.preceding = slots - 1
        self.following[offsets - 1] = self.preceding[offsets] = _NULL_INDEX
        self.rank_at = np.full(len(slots), _NULL_INDEX, np.int32)
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for start in range(0, len(symbols), 2**18):
            self._enter(slots[:-1][start : start + 2**18])

    def merge(self, rank: int, merged_id: int) -> None:
        """Merge all occurrences of the pair with this rank and index the new adjacent pairs."""
        left_pos = np.sort(np.concatenate(self.positions.pop(rank)))
        left_pos = left_pos[
            flag_run_starts(left_pos) & (self.rank_at[left_pos] == rank)
        ]
        if not len(left_pos):
            return
        overlaps = self.following[left_pos[:-1]] == left_pos[1:]
        if overlaps.any():
            # Pairs overlap in a run of identical symbols, so merge every other one from the left.
            indices = np.arange(len(left_pos))
            run_starts = np.maximum.accumulate(
                np.where(np.append(False, overlaps), 0, indices)
            )
            left_pos = left_pos[(indices - run_starts) % 2 == 0]

        right_pos = self.following[left_pos]
        self.symbols[left_pos], self.symbols[right_pos], self.rank_at[right_pos] = (
            merged_id,
            _NULL_INDEX,
            _NULL_INDEX,
        )
        self.following[left_pos] = self.following[right_pos]
        self.preceding[self.following[left_pos]] = left_pos
        prev_pos = self.preceding[left_pos]
        self._enter(np.concatenate([left_pos, prev_pos[prev_pos != _NULL_INDEX]]))

    def _enter(self, left_pos: np.ndarray) -> None:
        ranks = self.merges.ranks_of(
            self.symbols[left_pos], self.symbols[self.following[left_pos]]
        )
        self.rank_at[left_pos] = ranks
        entries = np.sort((ranks << 32 | left_pos)[ranks != _NULL_INDEX])
        ranks = entries >> 32
        left_pos = entries.astype(np.int32)
        starts = np.flatnonzero(flag_run_starts(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.positions[rank].append(left_pos[start:end])
