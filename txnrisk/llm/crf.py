"""A linear-chain conditional random field (CRF) for word-level language identification."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from txnrisk.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    sliding_uint64,
    counts_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from txnrisk.llm.text import Texts

_FEATURE_BITS = 17
_AFFIX_BYTES = (1, 2, 3, 4, 6)
_GRAM_BYTES = (2, 3, 4)


class Features(NamedTuple):
    """Features for a batch of words.

    ``affixes`` has one column of hashed prefixes and suffixes per word, and ``grams`` has one
    column of hashed n-grams per byte. ``flags`` has one row per word: a bias term of 1, followed by
    a lexicon membership indicator for each language.
    """

    affixes: np.ndarray
    grams: np.ndarray
    sizes: np.ndarray
    flags: np.ndarray

    @classmethod
    def of(
        cls, words: pa.StringArray, lexicons: Sequence[pa.StringArray]
    ) -> "Features":
        """Extract features from ``words``, each of which must be non-empty."""
        data, offsets = Texts.of(words)
        byte_windows = sliding_uint64(data)
        sizes = np.diff(offsets)
        bytes_left = np.repeat(offsets[1:], sizes) - np.arange(len(data))

        def hash_features(
            feature_type: int, values: np.ndarray, lengths: np.ndarray
        ) -> np.ndarray:
            tagged = values & LOW_BYTE_MASKS[lengths] | np.uint64(feature_type << 56)
            return (tagged * GOLDEN_GAMMA >> np.uint64(64 - _FEATURE_BITS)).astype(
                np.int32
            )

        affixes, prefixes = [], byte_windows[offsets[:-1]]
        for size in _AFFIX_BYTES:
            lengths = np.minimum(sizes, size)
            affixes.append(hash_features(10 + size, prefixes, lengths))
            affixes.append(
                hash_features(20 + size, byte_windows[offsets[1:] - lengths], lengths)
            )
        grams = [
            hash_features(size, byte_windows[:-1], np.minimum(bytes_left, size))
            for size in _GRAM_BYTES
        ]
        in_lexicon = (
            pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)
            for lexicon in lexicons
        )
        flags = np.column_stack([np.ones(len(words), np.float32), *in_lexicon])
        return cls(np.array(affixes), np.array(grams), sizes, flags)

    def gram_scales(self) -> np.ndarray:
        """Return scale factors that downweight the many overlapping n-grams of long words."""
        return (1 / np.sqrt(self.sizes, dtype=np.float32))[:, None]


class Weights:
    """A weight matrix with one column per language and views of its three row blocks."""

    def __init__(self, matrix: np.ndarray) -> None:
        self.matrix = matrix
        split_indices = [2**_FEATURE_BITS, 2**_FEATURE_BITS + matrix.shape[1]]
        self.hashed, self.transitions, self.flags = np.split(matrix, split_indices)

    @classmethod
    def zeros(cls, n_languages: int) -> "Weights":
        """Return all-zero weights, under which every label sequence is equally likely."""
        return cls(
            np.zeros((2**_FEATURE_BITS + 2 * n_languages + 1, n_languages), np.float32)
        )

    def scores(self, features: Features) -> np.ndarray:
        """Compute the emission score for each word and language."""
        byte_scores = sum(self.hashed.take(ids, axis=0) for ids in features.grams)
        scores = (
            np.add.reduceat(byte_scores, counts_to_offsets(features.sizes)[:-1])
            * features.gram_scales()
        )
        scores += sum(self.hashed.take(ids, axis=0) for ids in features.affixes)
        return scores + features.flags @ self.flags

    def gradient(
        self, features: Features, lengths: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the labels' log-likelihood: observed minus expected counts."""
        inference = ForwardBackward(
            potentials(self.scores(features)), lengths, self.transitions
        )
        observed = np.eye(self.matrix.shape[1], dtype=np.float32)[labels]
        errors = observed - inference.marginals()
        gram_errors = np.repeat(errors * features.gram_scales(), features.sizes, axis=0)
        non_initial = np.flatnonzero(concat_ranges(0, lengths))

        gradient = Weights(np.zeros_like(self.matrix))
        gradient.transitions[:] = (
            observed[non_initial - 1].T @ observed[non_initial]
            - inference.pair_counts()
        )
        gradient.flags[:] = features.flags.T @ errors
        ids = np.concatenate([*features.affixes, *features.grams])
        feature_errors = [errors] * len(features.affixes) + [gram_errors] * len(
            features.grams
        )
        for language, column in enumerate(np.concatenate(feature_errors).T):
            gradient.hashed[:, language] = np.bincount(
                ids, column, len(gradient.hashed)
            )
        return gradient.matrix


def potentials(scores: np.ndarray) -> np.ndarray:
    """Convert scores to positive potentials, scaled to keep chain products in float32 range."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


class ForwardBackward:
    """Exact forward-backward inference over a batch of concatenated word sequences.

    Words are packed in time-major order, longest sequence first, so a single matrix product
    advances all active sequences by one step.
    """

    def __init__(
        self, factors: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ) -> None:
        self._positions = concat_ranges(0, lengths)
        batch_sizes = np.bincount(self._positions, minlength=1)
        step_offsets = counts_to_offsets(batch_sizes)
        ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self._slots = (
            step_offsets[self._positions] + ranks[list_parent_indices(lengths)]
        )
        self._moves = transition_factors = np.exp(transitions - transitions.max())
        self._ones = ones = np.ones_like(transition_factors)
        word_indices = np.empty_like(self._slots)
        word_indices[self._slots] = np.arange(len(word_indices))
        self._factors = factors = factors.take(word_indices, axis=0)

        starts = step_offsets.tolist()
        steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(
                starts, starts[1:], starts[2:], strict=False
            )
        ]
        self._forward, self._backward = forward, backward = (
            factors.copy(),
            np.ones_like(factors),
        )
        for prev, curr in steps:
            alpha = (forward[prev] @ transition_factors) * factors[curr]
            np.divide(alpha, alpha @ ones, out=forward[curr])
        for prev, curr in reversed(steps):
            beta = (factors[curr] * backward[curr]) @ transition_factors.T
            np.divide(beta, beta @ ones, out=backward[prev])

    def marginals(self) -> np.ndarray:
        """Return each word's marginal probability per language, given its full sequence."""
        joint = self._forward * self._backward
        return (joint / (joint @ self._ones)).take(self._slots, axis=0)

    def pair_counts(self) -> np.ndarray:
        """Return the expected transition count for each ordered pair of languages."""
        non_initial = np.flatnonzero(self._positions)
        left = self._forward[self._slots[non_initial - 1]]
        right = (self._factors * self._backward)[self._slots[non_initial]]
        return self._moves * (
            left.T @ (right / ((left @ self._moves * right) @ self._ones))
        )
