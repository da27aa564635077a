"""Token-group matrix rows, each holding a small group of similar sets and their token union."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txnrisk.llm.arrays import (
    count_per_list,
    list_column,
    list_rows,
    counts_to_offsets,
    list_parent_indices,
    concat_ranges,
)

_TOKENS_PER_PRODUCT = 2**13


class TokenGroup(NamedTuple):
    """A group of token sets, dictionary-encoded against their sorted union ``tokens``.

    ``places`` holds the token indices of all members, and ``lengths`` the number per member.
    Tokens that appear in no other set in the corpus are omitted, but still counted in ``sizes``.
    ``copies`` is the number of documents that share each member's set.
    """

    doc_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    lengths: np.ndarray
    places: np.ndarray
    tokens: np.ndarray

    @classmethod
    def of(cls, members: Sequence[tuple[int, int, int, np.ndarray]]) -> "TokenGroup":
        """Build a group from ``(doc_id, size, copies, tokens)`` tuples."""
        *scalar_fields, token_sets = zip(*members, strict=True)
        tokens, token_indices = np.unique(
            np.concatenate(token_sets), return_inverse=True
        )
        return cls(
            *map(np.array, scalar_fields),
            np.array([len(s) for s in token_sets]),
            token_indices,
            tokens,
        )

    def count_per_member(self, token_mask: np.ndarray) -> np.ndarray:
        """Count each member's tokens that are selected by ``token_mask``."""
        return count_per_list(token_mask[self.places], counts_to_offsets(self.lengths))

    def incidence(self, members: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Build the binary incidence matrix of the selected members and tokens."""
        columns = np.full(len(self.tokens), len(token_indices))
        columns[token_indices] = np.arange(len(token_indices))
        matrix = np.zeros((len(self.doc_ids), len(token_indices) + 1), np.float32)
        matrix[list_parent_indices(self.lengths), columns[self.places]] = 1
        return matrix[members, :-1]


GROUP_TYPE = (
    f"struct<{', '.join(f'{field}:array<long>' for field in TokenGroup._fields)}>"
)


def to_column(groups: Sequence[TokenGroup]) -> pa.StructArray:
    """Serialize groups to a ``GROUP_TYPE`` column."""
    fields = [
        list_column(
            counts_to_offsets([len(array) for array in arrays]), np.concatenate(arrays)
        )
        for arrays in zip(*groups, strict=True)
    ]
    return pa.StructArray.from_arrays(fields, TokenGroup._fields)


def from_column(column: pa.StructArray) -> list[TokenGroup]:
    """Deserialize groups from a ``GROUP_TYPE`` column."""
    return [
        TokenGroup(*row) for row in zip(*map(list_rows, column.flatten()), strict=True)
    ]


def probes(group: TokenGroup, n_groups: np.ndarray, percent: int) -> np.ndarray:
    """Return prefix-filter tokens: any other group with a matching set must contain at least one.

    ``n_groups`` is the number of groups containing each token. If a member can miss at most k of
    its shared tokens and still meet the threshold, probing its k + 1 rarest ones is sufficient.
    """
    is_shared = n_groups > 1
    n_shared = group.count_per_member(is_shared)
    min_overlap = -(-percent * group.sizes // 100)
    entry_mask = is_shared[group.places]
    members = list_parent_indices(group.lengths)[entry_mask]
    token_indices = group.places[entry_mask]
    rarest_first = token_indices[np.lexsort((n_groups[token_indices], members))]
    prefix_indices = concat_ranges(
        counts_to_offsets(n_shared)[:-1], np.maximum(n_shared - min_overlap + 1, 0)
    )
    return group.tokens[np.unique(rarest_first[prefix_indices])]


def compute_link_matrix(
    queries: TokenGroup, group: TokenGroup, percent: int
) -> np.ndarray:
    """Return a query-by-member mask of the pairs that meet the Jaccard threshold ``percent``.

    A query's overlap with the group's union is an upper bound on its overlap with any member, so
    members are compared only against queries for which that bound meets the threshold.
    """
    token_indices = np.minimum(
        np.searchsorted(group.tokens, queries.tokens), len(group.tokens) - 1
    )
    in_union = group.tokens[token_indices] == queries.tokens
    is_candidate = 100 * queries.count_per_member(in_union) >= percent * queries.sizes
    links = np.zeros((len(queries.sizes), len(group.sizes)), bool)
    if not is_candidate.any():
        return links

    shared_indices = np.flatnonzero(in_union)
    all_members = np.ones(len(group.sizes), bool)
    overlaps = np.zeros((is_candidate.sum(), len(group.sizes)), np.int64)
    for start in range(0, len(shared_indices), _TOKENS_PER_PRODUCT):
        chunk = shared_indices[start : start + _TOKENS_PER_PRODUCT]
        product = (
            queries.incidence(is_candidate, chunk)
            @ group.incidence(all_members, token_indices[chunk]).T
        )
        overlaps += product.astype(np.int64)
    union_sizes = queries.sizes[is_candidate, None] + group.sizes - overlaps
    links[is_candidate] = 100 * overlaps >= percent * union_sizes
    return links


def summarize_links(queries: TokenGroup, group: TokenGroup, percent: int) -> np.ndarray:
    """Return each linked set's id, the minimum id in its local component, and its link count.

    This preserves the connected components and link counts without emitting individual pairs.
    """
    links = compute_link_matrix(queries, group, percent)
    if queries is group:
        np.fill_diagonal(links, True)
    sentinel = np.iinfo(np.int64).max
    query_roots = queries.doc_ids
    member_roots = group.doc_ids
    while True:
        neighbor_roots = np.where(links, query_roots[:, None], sentinel).min(axis=0)
        member_roots = np.minimum(member_roots, neighbor_roots)
        neighbor_roots = np.where(links, member_roots, sentinel).min(axis=1)
        if (neighbor_roots >= query_roots).all():
            break
        query_roots = np.minimum(query_roots, neighbor_roots)

    if queries is group:
        summary = np.column_stack(
            [group.doc_ids, query_roots, links @ group.copies - group.copies]
        )
    else:
        query_summary = np.column_stack(
            [queries.doc_ids, query_roots, links @ group.copies]
        )
        member_summary = np.column_stack(
            [group.doc_ids, member_roots, queries.copies @ links]
        )
        summary = np.concatenate([query_summary, member_summary])
    return summary[summary[:, 2] > 0]
