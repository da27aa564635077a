"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Each task processes its partition in blocks of a few megabytes. BPE merges are applied to a block's
distinct words using a shared index of pair occurrences, and the token ids are then gathered for
each text. No shuffle is required.

Words made of common letters take a vectorized fast path. All other text is split by the tokenizer's
own normalizer and pre-tokenizer, so rare characters are handled as they were in training.

Token ids use the training shard format: a binary column of little-endian unsigned 32-bit
integers, readable with ``numpy.frombuffer(ids, "<u4")``.
"""

import json
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from txnrisk.llm.arrays import (
    flag_run_starts,
    list_column,
    counts_to_offsets,
    struct_column,
)
from txnrisk.llm.frames import apply_in_slices, with_struct_fields
from txnrisk.llm.pair_index import Merges
from txnrisk.llm.text import Texts, is_ascii_letter, is_white_space

_BLOCK_BYTES = 2**22

# Split pattern used by lowercasing word-level vocabularies, supported alongside ByteLevel's own.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Matches one word of Latin, Greek or Cyrillic letters that need only case normalization.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]+$"
_SENTENCE_MARKS = list(b".,;:!?")

# Prefix that marks a word as an added token. This byte never occurs in valid UTF-8.
_ADDED_TOKEN_MARKER = b"\xff"


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map each code point in a byte-level vocabulary to the byte it represents.

    Visible Latin-1 characters map to themselves; the other bytes use code points from U+0100 up.
    """
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    other_bytes = sorted(set(range(256)) - set(visible_bytes))
    return {byte: byte for byte in visible_bytes} | dict(enumerate(other_bytes, 256))


class BytePairCodec:
    """A byte-level BPE tokenizer that is loaded from a file once and serialized with the tasks."""

    def __init__(self, path: str | Path) -> None:
        tokenizer = Tokenizer.from_file(str(path))
        spec = json.loads(tokenizer.to_str())
        _validate_tokenizer_spec(spec)
        vocabulary = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._merges = Merges(spec["model"]["merges"], vocabulary)
        self._byte_of = _build_unicode_to_byte_map()
        self._decodes_bytes = spec["decoder"] is not None
        self._byte_ids, self._final_byte_ids = np.zeros((2, 256), np.int32)
        for code_point, byte in self._byte_of.items():
            self._byte_ids[byte] = vocabulary[chr(code_point)]
            self._final_byte_ids[byte] = vocabulary[chr(code_point) + suffix]

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token ids."""
        chunks, chunk_offsets = _split_into_chunks(Texts.of(texts))
        chunks = chunks.dictionary_encode()
        words = self._words(chunks.dictionary)
        distinct_words = words.values.dictionary_encode()
        word_ids = self._merge(distinct_words.dictionary)
        chunk_ids = _concatenate(
            word_ids.take(distinct_words.indices), words.offsets.to_numpy()
        )
        return _concatenate(chunk_ids.take(chunks.indices), chunk_offsets)

    def decode(self, token_ids: pa.Array) -> pa.StringArray:
        """Decode each row of token ids, joining tokens with spaces if no decoder is configured."""
        packed = Texts.of(token_ids)
        if (packed.offsets % 4).any():
            raise ValueError("token ids must be whole 32-bit integers")
        tokens = self._tokens.take(
            np.minimum(packed.data.view("<u4"), len(self._tokens) - 1)
        )
        offsets = packed.offsets // 4
        if tokens.null_count:
            offsets = counts_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = list_column(offsets, tokens.drop_null())
        if not self._decodes_bytes:
            return pc.binary_join(token_lists, " ")
        encoded = map(self._bytes_of, pc.binary_join(token_lists, "").to_pylist())
        return pa.array(
            [data.decode(errors="replace") for data in encoded], pa.string()
        )

    def _words(self, chunks: pa.StringArray) -> pa.ListArray:
        """Normalize and pre-tokenize each chunk, returning its words as bytes."""
        (probe_word,) = self._split(" A")
        normalized = pc.utf8_lower(chunks) if probe_word.islower() else chunks
        normalized = (
            normalized
            if probe_word.startswith(b" ")
            else pc.ascii_ltrim(normalized, " ")
        )
        fast_path_words = list_column(
            np.arange(len(chunks) + 1), normalized.cast(pa.binary())
        )

        fallback_indices = pc.indices_nonzero(
            pc.invert(pc.match_substring_regex(chunks, _PLAIN_WORD))
        )
        fallback_words = pa.array(
            map(self._split, chunks.take(fallback_indices).to_pylist()),
            fast_path_words.type,
        )
        take_indices = np.arange(len(chunks))
        take_indices[fallback_indices] = len(chunks) + np.arange(len(fallback_indices))
        return pa.concat_arrays([fast_path_words, fallback_words]).take(take_indices)

    def _split(self, chunk: str) -> list[bytes]:
        if chunk in self._added:
            return [_ADDED_TOKEN_MARKER + chunk.encode()]
        parts = self._added_pattern.split(chunk)
        if len(parts) > 1:
            return list(chain.from_iterable(map(self._split, parts)))
        normalized = (
            self._normalizer.normalize_str(chunk) if self._normalizer else chunk
        )
        words = self._pre_tokenizer.pre_tokenize_str(normalized)
        return [self._bytes_of(word) for word, _ in words]

    def _bytes_of(self, text: str) -> bytes:
        return text.translate(self._byte_of).encode("latin-1")

    def _merge(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Apply BPE merges and return the packed token ids of each word."""
        data, offsets = Texts.of(words)
        symbols = self._byte_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_byte_ids[data[last_indices]]
        ids, counts = self._merges.apply(symbols, offsets)
        merged = Texts(
            ids.astype("<u4").view(np.uint8), 4 * counts_to_offsets(counts)
        ).column()

        added_tokens = pa.array(
            [_ADDED_TOKEN_MARKER + token.encode() for token in self._added], pa.binary()
        )
        added_ids = pa.array(
            [token_id.to_bytes(4, "little") for token_id in self._added.values()],
            pa.binary(),
        )
        return pc.coalesce(added_ids.take(pc.index_in(words, added_tokens)), merged)


def encode(
    docs_df: DataFrame, codec: BytePairCodec, *, with_decoded: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` without truncation. Null or empty text yields no tokens.

    Special tokens are not inserted, but any that appear in the text map to their ids.
    ``with_decoded`` also adds ``decoded_text`` in the same pass to show where tokenization is lossy.
    """

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        decoded = {"decoded_text": codec.decode(ids)} if with_decoded else {}
        return struct_column(
            n_tokens=np.diff(Texts.of(ids).offsets) // 4, token_ids=ids, **decoded
        )

    fields = "n_tokens:long, token_ids:binary" + (
        ", decoded_text:string" if with_decoded else ""
    )
    encoded = apply_in_slices(
        encode_batch, f"struct<{fields}>", "text", slice_bytes=_BLOCK_BYTES
    )
    return with_struct_fields(docs_df, encoded)


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into ``decoded_text``, skipping unknown ids. Null yields empty text."""
    return df.withColumn(
        "decoded_text", apply_in_slices(codec.decode, "string", "token_ids")
    )


def _split_into_chunks(texts: Texts) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into roughly word-sized chunks and return them with per-text chunk offsets.

    No pre-tokenized word spans a chunk boundary, so identical chunks have identical token ids.
    Boundaries fall before a run of whitespace, between a single newline and a letter, and between
    a letter and sentence punctuation.
    """
    data = np.append(texts.data, np.uint8(0))
    is_space = is_white_space(data)
    is_letter = is_ascii_letter(data)
    space_starts = np.flatnonzero(is_space[2:] & ~is_space[1:-1]) + 2
    multibyte_spaces = (
        chr(code_point).encode()
        for code_point in range(0x80, 0x3001)
        if chr(code_point).isspace()
    )
    space_suffixes = [int.from_bytes(space[-2:]) for space in multibyte_spaces]
    space_starts = space_starts[
        ~np.isin(
            data[space_starts - 2].astype(np.int32) << 8 | data[space_starts - 1],
            space_suffixes,
        )
    ]
    line_starts = (
        space_starts[(data[space_starts] == ord("\n")) & is_letter[space_starts + 1]]
        + 1
    )
    word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
    punctuation_starts = word_ends[np.isin(data[word_ends], _SENTENCE_MARKS)]

    boundaries = np.sort(
        np.concatenate([space_starts, line_starts, punctuation_starts, texts.offsets])
    )
    boundaries = boundaries[flag_run_starts(boundaries)]
    chunks = Texts(texts.data, boundaries).column().view(pa.string())
    return chunks, np.searchsorted(boundaries, texts.offsets)


def _concatenate(values: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the binary values between each pair of consecutive offsets."""
    flat = Texts.of(values)
    return Texts(flat.data, flat.offsets[offsets]).column()


def _validate_tokenizer_spec(spec: dict) -> None:
    """Raise ``ValueError`` if this codec cannot reproduce the tokenizer's token ids."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    def preserves_chunk_boundaries(step: dict) -> bool:
        match step:
            case {"type": "NFC" | "Lowercase"}:
                return True
            case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
                return True
            case {"type": "Split", "behavior": "Removed", "invert": True}:
                return step["pattern"] == {"Regex": _WORD_PATTERN}
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_supported_token(token: dict) -> bool:
        options = (
            "single_word",
            "lstrip",
            "rstrip",
            *["normalized"] * bool(spec["normalizer"]),
        )
        return re.fullmatch("[!-~]+", token["content"]) and not any(
            map(token.get, options)
        )

    model = spec["model"]
    pre_tokenizers = get_steps(spec["pre_tokenizer"], "pretokenizers")
    requirements = {
        "a BPE model": model["type"] == "BPE",
        "plain merges": not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "byte-level words": pre_tokenizers
        and pre_tokenizers[-1]["type"] == "ByteLevel",
        "a split into words": any(
            step.get("use_regex", True) for step in pre_tokenizers
        ),
        "known steps": all(
            map(
                preserves_chunk_boundaries,
                get_steps(spec["normalizer"], "normalizers") + pre_tokenizers,
            )
        ),
        "plain added tokens": all(map(is_supported_token, spec["added_tokens"])),
        "no decoder but ByteLevel": not spec["decoder"]
        or spec["decoder"]["type"] == "ByteLevel",
    }
    if missing := [name for name, is_met in requirements.items() if not is_met]:
        raise ValueError(f"the tokenizer must have {' and '.join(missing)}")
