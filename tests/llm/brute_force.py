"""Brute-force reference implementations of the deduplication rules."""

import re
from collections import Counter
from itertools import combinations, groupby

from tests.llm.corpora import split_words


def flags_to_spans(flags: list[bool]) -> list[tuple[int, int]]:
    spans, start = [], 0
    for flag, run in groupby(flags):
        end = start + len(list(run))
        if flag:
            spans.append((start, end))
        start = end
    return spans


def sliding_windows(items, size: int) -> list:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def flag_repeated_items(items, size: int, is_repeat) -> list[bool]:
    flags = [False] * len(items)
    for start, window in enumerate(sliding_windows(items, size)):
        if is_repeat(window):
            flags[start : start + size] = [True] * size
    return flags


def remove_repeated_bytes_reference(texts: dict, depth: int) -> dict[int, tuple]:
    """Return (byte count, removed byte count, removed spans, retained bytes) per document."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        window for data in encoded.values() for window in sliding_windows(data, depth)
    )
    results = {}
    for doc_id, data in encoded.items():
        flags = flag_repeated_items(data, depth, lambda window: counts[window] > 1)
        kept_bytes = bytes(
            byte for byte, flag in zip(data, flags, strict=True) if not flag
        )
        results[doc_id] = len(data), sum(flags), flags_to_spans(flags), kept_bytes
    return results


def remove_repeated_passages_reference(
    texts: dict, window_size: int
) -> dict[int, tuple]:
    """Return (word count, removed word count, removed spans, retained words) per document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words = tuple(split_words(texts[doc_id]))
        flags = flag_repeated_items(words, window_size, seen.__contains__)
        seen.update(sliding_windows(words, window_size))
        kept_words = [word for word, flag in zip(words, flags, strict=True) if not flag]
        results[doc_id] = len(words), sum(flags), flags_to_spans(flags), kept_words
    return results


def shingles(text: str | None, size: int) -> set[tuple]:
    words = tuple(
        split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    )
    return set(sliding_windows(words, min(size, len(words)))) if words else set()


def link_similar_documents_reference(
    texts: dict, shingle_size: int, percent: int
) -> dict[int, tuple]:
    """Return (shingle count, component ID, link count) per document."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    n_links = Counter()
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            n_links.update([left, right])
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id]), n_links[doc_id])
        for doc_id in shingle_sets
    }
