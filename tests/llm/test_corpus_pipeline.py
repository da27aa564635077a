"""Test that each stage handles injected bad records and leaves clean documents unchanged."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS
from txnrisk.sources.scratch import stored
from txnrisk.sources.small import create_small_df


def test_injected_records_are_handled_by_expected_stage(spark):
    rng = random.Random(1)

    def generate_text(n_words: int) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n_words))

    # All texts are synthetic, including the low-quality ones.
    clean_texts = {
        doc_id: f"{generate_text(100)}\n{generate_text(100)}" for doc_id in range(40)
    }
    unique_prefix = generate_text(150)
    injected_texts = {
        50: clean_texts[1].replace(" ", "### "),
        51: None,
        52: clean_texts[2],
        53: clean_texts[3] + " extra",
        54: f"{unique_prefix} {clean_texts[4][:359]}",
        55: clean_texts[5][:119],
    }
    rows = [
        (n, text, None, f"s{n % 2}", len(text or ""))
        for n, text in (clean_texts | injected_texts).items()
    ]
    docs = create_small_df(spark, rows + rows[:1], DOCUMENT_SCHEMA).selectExpr(
        "*", "1 as kept"
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, "unused"))
        outputs[name] = docs.collect()

    def get_doc_ids(stage_name: str) -> list[int]:
        return sorted(row.doc_id for row in outputs[stage_name])

    assert get_doc_ids("quality_rules") == [0, *clean_texts, 52, 53, 54, 55]
    assert get_doc_ids("jaccard_join") == [*clean_texts, 54, 55]
    assert {
        row.doc_id: row.text for row in outputs["substring_dedup"]
    } == clean_texts | {54: f"{unique_prefix} "}
    assert all(row.n_chars == len(row.text) for row in outputs["substring_dedup"])
    assert set(outputs["source_mixing"]) <= set(outputs["substring_dedup"])
    assert max(Counter(get_doc_ids("source_mixing")).values()) > 1
    assert get_doc_ids("bpe_encoding") == get_doc_ids("source_mixing")
    assert all(
        len(row.token_ids) == 4 * row.n_tokens > 0 for row in outputs["bpe_encoding"]
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_standalone_stage_handles_edge_cases_and_conflicting_columns(spark, name):
    long_text = " ".join(f"word{i}" for i in range(100_000))
    rows = [
        (doc_id, text, None, "web", None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    docs = create_small_df(spark, [*rows, rows[-1], (None,) * 5], DOCUMENT_SCHEMA)
    conflicting_df = docs.selectExpr(
        "*", "0 as kept", "0 as n_removed", "0 as copy", "0 as n_tokens"
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, conflicting_df, "unused"
    ).toArrow()

    assert (result.column_names == docs.columns) == (name != "bpe_encoding")
    if name == "source_mixing":
        assert set(result["doc_id"].to_pylist()) <= set(range(len(rows)))
    else:
        # The Jaccard join drops the duplicate row, and "ONE" as a duplicate of "one".
        expected_counts = {"quality_rules": 3, "jaccard_join": len(rows)}
        assert result.num_rows == expected_counts.get(name, len(rows) + 2)


def test_empty_input_returns_no_rows_and_restores_session_config(
    spark, configure, tmp_path
):
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "9m")
    create_small_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "9m"
