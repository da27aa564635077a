"""Test the BPE codec against the tokenizers library."""

import json
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    assign_doc_ids,
    tokenizer_path,
)
from txnrisk.llm import bpe, queries

TOKENIZER_EDGE_CASE_TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's WE'LL they'd've  x'S 1234 ½ ΟΔΟΣ İstanbul ǅ ß é ́ ﬁ",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|><|endoftext|><|endoftext|> \n <|endoftext|",
    "x   y　\n\nz\x85 \x1c   !!!!!!! ..... aaaaaaa abababab",
]
ALPHABET = [*"aAbst'.!1é́Σ \n\t  😀", "<|endoftext|>", "the", "ing"]


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def both(request) -> tuple[bpe.BytePairCodec, Tokenizer]:
    path = tokenizer_path(request.param)
    return bpe.BytePairCodec(path), Tokenizer.from_file(str(path))


def get_expected_round_trip(
    tokenizer: Tokenizer, text: str | None
) -> tuple[bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


def assert_matches_reference(codec_and_tokenizer, texts: list) -> None:
    codec, tokenizer = codec_and_tokenizer
    ids = codec.encode(pa.array(texts, pa.string()))
    actual = zip(ids.to_pylist(), codec.decode(ids).to_pylist(), strict=True)
    for text, result in zip(texts, actual, strict=True):
        assert result == get_expected_round_trip(tokenizer, text), ascii(text)[:200]


@settings(database=None, deadline=None, max_examples=150)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(ALPHABET)).map("".join) | st.text(), min_size=1
    )
)
def test_matches_reference_on_arbitrary_text(both, texts):
    assert_matches_reference(both, texts)


def test_matches_reference_across_unicode_range(both):
    codepoints = [
        *range(0x3100),
        *range(0x3100, 0xD800, 29),
        *range(0xE000, sys.maxunicode, 173),
    ]
    assert_matches_reference(
        both, [f"a{chr(cp)}b {chr(cp)} .{chr(cp)}1" for cp in codepoints]
    )


def test_spark_round_trip_matches_reference(spark, both, small_dir):
    codec, tokenizer = both
    corpus = [row.text for row in queries.read_table(spark, small_dir).collect()]
    texts = assign_doc_ids(
        [*corpus, *TOKENIZER_EDGE_CASE_TEXTS, "long text " * 50_000, "ab" * 20_000]
    )
    result = bpe.decode(bpe.encode(create_documents_df(spark, texts), codec), codec)
    actual = collect_by_id(result, "token_ids", "decoded_text", "n_tokens")
    for doc_id, text in texts.items():
        ids, decoded = get_expected_round_trip(tokenizer, text)
        assert actual[doc_id] == (ids, decoded, len(ids) // 4)


def test_decode_skips_unknown_and_null_ids(both):
    codec, tokenizer = both
    ids = pa.array([np.array([320, 10**9, 321], "<u4").tobytes(), None])
    assert codec.decode(ids).to_pylist() == [tokenizer.decode([320, 10**9, 321]), ""]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(tokenizer_path("byte_bpe_50k").read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="known steps"):
        bpe.BytePairCodec(tmp_path / "other.json")
