"""Test the predefined queries on a sample corpus extended with edge cases and duplicates."""

from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_matches_sql
from tests.llm.brute_force import remove_repeated_bytes_reference
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, tokenizer_path
from txnrisk.llm import queries


@pytest.fixture(scope="module")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, key, column in [
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "html"),
    ]:
        source_df = pd.read_parquet(f"{small_dir}/{name}.parquet")
        values = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *source_df[column][:5]]
        extra_df = pd.DataFrame(
            {key: range(10**6, 10**6 + len(values)), column: values}
        )
        pd.concat([source_df, extra_df]).to_parquet(
            output_dir / f"{name}.parquet", index=False
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def texts(corpus_dir) -> dict[int, str | None]:
    return (
        pd.read_parquet(f"{corpus_dir}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(queries.jaccard_join, queries.SIMILAR_DOCUMENTS_SQL, id="links"),
        pytest.param(
            queries.substring_dedup, queries.SUBSTRING_DEDUP_SQL, id="passages"
        ),
        pytest.param(queries.warc_round_trip, queries.PAGE_RECORDS_SQL, id="archives"),
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    assert_matches_sql(query(spark, corpus_dir), sql, corpus_dir)


def test_suffix_dedup_matches_brute_force(spark, corpus_dir, texts):
    expected = {
        doc_id: (n_bytes, n_removed, len(spans), sha256(kept_bytes).hexdigest())
        for doc_id, (
            n_bytes,
            n_removed,
            spans,
            kept_bytes,
        ) in remove_repeated_bytes_reference(texts, 400).items()
    }
    result = queries.suffix_dedup(spark, corpus_dir)
    assert collect_by_id(result, *result.columns[1:]) == expected


def test_bpe_round_trip_matches_tokenizers_library(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path("word_bpe_49k")))
    expected = {}
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        outputs = (
            np.array(ids, "<u4"),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[doc_id] = len(ids), *(sha256(output).hexdigest() for output in outputs)
    result = queries.bpe_round_trip(spark, corpus_dir)
    assert collect_by_id(result, *result.columns[1:]) == expected
