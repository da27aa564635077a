"""Pipeline that turns raw documents into a shuffled, tokenized training corpus.

Each stage consumes the previous stage's output. All but the last return only the document columns
(``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``). Empty input produces empty output, texts
are never truncated, and a null language or source is treated as a regular value. The first stage
drops null and empty texts and the second drops duplicate rows; the other stages give those rows no
special handling.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.cluster import setting
from txnrisk.llm import bpe
from txnrisk.llm.jaccard_join import drop_near_duplicates
from txnrisk.llm.mixing import mix_sources
from txnrisk.llm.quality import drop_low_quality
from txnrisk.llm.queries import read_table, load_word_codec
from txnrisk.llm.substring_dedup import remove_repeated_passages
from txnrisk.sources.scratch import stored, working_tables

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Spark's default 64 MB Arrow batches leave large off-heap buffers allocated on the executors.
_ARROW_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def _prepare_stage_input(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size and select the document columns.

    The config stays set after the call because stages are evaluated lazily, at write time.
    """
    spark.conf.set(*_ARROW_BATCH_SIZE_CONF)
    return docs.select(*DOCUMENT_COLUMNS)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all null and empty texts."""
    return drop_low_quality(_prepare_stage_input(spark, docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row (lowest ID) per group and all rows with a null ID."""
    return drop_near_duplicates(
        _prepare_stage_input(spark, docs), shingle_words=5, percent=80
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove word 13-grams seen in an earlier document, and drop documents that lose every word."""
    deduped_df = remove_repeated_passages(_prepare_stage_input(spark, docs), window=13)
    is_unchanged = F.col("n_removed") == 0
    updated_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text")),
        "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length("kept_text")
        ),
    }
    should_keep = is_unchanged | (F.col("n_removed") < F.col("n_words"))
    # A plain filter would be pushed down below the passage removal, running it twice per text.
    row_array_or_null = F.when(should_keep, F.array(F.struct(*DOCUMENT_COLUMNS)))
    return deduped_df.withColumns(updated_columns).select(F.inline(row_array_or_null))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents to rebalance the sources. Copies keep their ``doc_id``."""
    return mix_sources(_prepare_stage_input(spark, docs)).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token IDs and the SHA-256 digest of the decoded text."""
    return bpe.encode(
        _prepare_stage_input(spark, docs), load_word_codec(), with_decoded=True
    ).select(
        *("doc_id", "lang", "source", "n_chars", "n_tokens", "token_ids"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    The session's Arrow batch size is restored afterwards.
    """
    docs = read_table(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with setting(spark, *_ARROW_BATCH_SIZE_CONF), working_tables(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
