"""Queries that run each operator on a full table in a data directory, hashing long text outputs.

Where a query has a DuckDB SQL equivalent, the SQL is defined next to it.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.cluster import new_scratch_path
from txnrisk.llm import bpe, quality, warc
from txnrisk.llm.chat import format_conversations
from txnrisk.llm.jaccard_join import link_similar_documents
from txnrisk.llm.language_id import fit_language_model, identify_languages
from txnrisk.llm.mixing import mix_sources
from txnrisk.llm.substring_dedup import remove_repeated_passages
from txnrisk.llm.suffix_dedup import remove_repeated_bytes
from txnrisk.llm.text import WHITE_SPACE
from txnrisk.sources.scratch import stored

_WORD = f"[^{WHITE_SPACE}]+"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_word_codec(tokenizer_dir: str | None = None) -> bpe.BytePairCodec:
    """Load the uncased 49,408-token BPE tokenizer, by default from ``$TOKENIZER_DIR``."""
    return bpe.BytePairCodec(
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule results, using thresholds per language and source."""
    counts_df = stored(
        quality.add_text_counts(read_table(spark, data_dir)).drop("text")
    )
    return quality.apply_quality_rules(
        counts_df, quality.fit_thresholds(counts_df)
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            F.array_join("failed_rules", ",").alias("failed_rules"),
        ),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of duplicate 400-byte substrings and return per-document stats."""
    return remove_repeated_bytes(read_table(spark, data_dir), depth=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at 85% Jaccard similarity on word 4-grams."""
    linked_df = link_similar_documents(
        read_table(spark, data_dir), shingle_words=4, percent=85
    )
    return linked_df.select("doc_id", "n_shingles", "component_id", "n_links")


SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '{_WORD}') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[place:place + 3], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))]) AS members
    FROM split),
cells AS (SELECT doc_id, len(members) AS size, unnest(members) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM cells one JOIN cells other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT partner, origin FROM reached JOIN links USING (doc_id))
SELECT doc_id, len(members) AS n_shingles,
    (SELECT min(origin) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word sequences that occur in an earlier document and return per-document stats."""
    # Skip single spaces, which are by far the most common separator and need no replacement.
    whitespace_pattern = f"(?! [^{WHITE_SPACE}])[{WHITE_SPACE}]+"
    normalized_text = F.trim(F.regexp_replace("kept_text", whitespace_pattern, " "))
    return remove_repeated_passages(read_table(spark, data_dir), window=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD}') AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed),
repeats AS (
    SELECT *, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS is_repeat
    FROM runs),
judged AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS cut
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        *("doc_id", held_out.alias("held_out"), "lang_pred", "score"),
        F.size("lang_spans").alias("n_spans"),
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged conversations as ChatML, dropping duplicates and prefixes of longer ones."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to new WARC archives and read back the record for each page."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        warc.parse_page_id("record_id").alias("page_id"),
        *("payload_bytes", "payload_digest", "record_type"),
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


PAGE_RECORDS_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
referring AS (
    SELECT *, if(strlen(payload) >= 1000,
        nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring"""


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a shuffled, same-size corpus with sources weighted by the square root of their size."""
    return mix_sources(read_table(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return bpe.encode(
        read_table(spark, data_dir), load_word_codec(), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
