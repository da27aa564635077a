"""Word-level and document-level language identification with a CRF.

Labels are only available per document, so the model is trained on synthetic code-switched
sequences, spliced from passages of labelled documents so that each word's language is known.
Training runs on shards of the passages in parallel and averages their weights after every epoch
(McDonald et al., "Distributed Training Strategies for the Structured Perceptron", 2010).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.draws import uniform_draw
from txnrisk.llm.arrays import (
    flag_run_starts,
    list_column,
    list_parent_indices,
    concat_ranges,
    struct_column,
)
from txnrisk.llm.crf import Features, ForwardBackward, Weights, potentials
from txnrisk.llm.frames import apply_in_slices, with_struct_fields
from txnrisk.llm.text import WHITE_SPACE
from txnrisk.sources.scratch import working_tables
from txnrisk.sources.small import collect_small

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_PASSAGE_WORDS = 24
_LEXICON_WORDS = 300
_SHARDS, _EPOCHS, _STEPS_PER_EPOCH = 4, 2, 40
_SEQUENCES_PER_STEP = 96
_PASSAGES_PER_SEQUENCE = 3
_SWITCH_PROBABILITY = 0.5
_LEARNING_RATE = 0.1

# Inference batch budget: bytes of text per batch times the number of languages.
_BLOCK_SIZE = 2**24

_RESULT_TYPE = (
    "struct<lang_pred:string, score:double, "
    "lang_spans:array<struct<start:long, end:long, lang:string>>>"
)


class LanguageModel(NamedTuple):
    """A fitted model: its languages, their most frequent words, and the ``crf.Weights`` matrix."""

    languages: list[str]
    lexicons: list[pa.StringArray]
    weights: np.ndarray


def fit_language_model(
    labelled_df: DataFrame, max_passages: int = 10_000, seed: int = 42
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses at most ``max_passages`` distinct 24-word passages per language, sampled by hash
    from all rows, so the result is independent of ids and partitioning. With no usable rows, the
    model has no languages. Input with more than ``MAX_LANGUAGES`` languages raises an error.
    """
    texts = labelled_df.select(F.col("lang").alias("lang"), F.col("text").alias("text"))
    texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    lang_counts = texts.groupBy("lang").agg(F.count("*").alias("n_texts"))
    n_texts = dict(sorted(collect_small(lang_counts, MAX_LANGUAGES)))
    languages = list(n_texts)
    weights = Weights.zeros(len(languages)).matrix
    if not languages:
        return LanguageModel([], [], weights)

    # Oversample rare languages, while still sampling them less often than common ones.
    priors = np.sqrt(list(n_texts.values()))
    with working_tables(labelled_df.sparkSession) as store:
        passages = store(_sample_passages(texts, n_texts, max_passages, seed))
        model = LanguageModel(languages, _build_lexicons(passages, languages), weights)
        for epoch in range(_EPOCHS):
            model = model._replace(
                weights=_train_epoch(passages, model, priors, seed, epoch)
            )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans``, predicted from ``text`` alone.

    ``lang_spans`` covers every word with half-open ranges of word indices and their most likely
    language. ``lang_pred`` is the language with the largest expected share of the words containing
    a letter, with ties broken alphabetically, and ``score`` is that share.

    A text that is null or has no letters gets ``und``, a score of 0 and no spans. The same applies
    to every text if the model has no languages.
    """
    block_bytes = _BLOCK_SIZE // max(len(model.languages), 4)
    predictions = apply_in_slices(
        lambda texts: _predict_languages(texts, model),
        _RESULT_TYPE,
        "text",
        slice_bytes=block_bytes,
    )
    return with_struct_fields(docs, predictions)


def _sample_passages(
    texts: DataFrame, n_texts: dict[str, int], max_passages: int, seed: int
) -> DataFrame:
    """Sample passages per language, downsampling texts first to bound the split and shuffle."""
    fractions = [max(max_passages / 4, 100) / count for count in n_texts.values()]
    fraction = F.map_from_arrays(F.lit(list(n_texts)), F.lit(fractions))[F.col("lang")]
    sampled_df = texts.filter(uniform_draw(F.col("text"), seed) < fraction).distinct()
    words = F.regexp_extract_all("text", F.lit(f"[^{WHITE_SPACE}]+"), 0)
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(_PASSAGE_WORDS))
    chunks = F.transform(starts, lambda start: F.slice("words", start, _PASSAGE_WORDS))
    passages = sampled_df.withColumn("words", words).select(
        "lang", F.explode(chunks).alias("words")
    )

    sample_window = Window.partitionBy("lang").orderBy(F.xxhash64(F.lit(seed), "words"))
    ranked_df = passages.distinct().withColumn(
        "number", F.row_number().over(sample_window)
    )
    return ranked_df.filter(F.col("number") <= max_passages)


def _build_lexicons(passages: DataFrame, languages: list[str]) -> list[pa.StringArray]:
    words = passages.select("lang", F.explode("words").alias("word"))
    counts = words.groupBy("lang", F.lower("word").alias("word")).count()
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    ranked_words = counts.withColumn("place", F.row_number().over(frequency_window))
    ranked_words = ranked_words.filter(F.col("place") <= _LEXICON_WORDS).groupBy("lang")
    lexicons = dict(ranked_words.agg(F.collect_list("word")).collect())
    return [
        pa.array(sorted(lexicons.get(language, [])), pa.string())
        for language in languages
    ]


def _train_epoch(
    passages: DataFrame, model: LanguageModel, priors: np.ndarray, seed: int, epoch: int
) -> np.ndarray:
    """Run one epoch of AdaGrad on each shard and return the averaged weights."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_ids = shard["shard"]
        shard = shard.sort_by([("lang", "ascending"), ("number", "ascending")])
        rng = np.random.default_rng([seed, epoch, shard_ids[0].as_py()])
        words = shard["words"].combine_chunks()
        labels = pc.index_in(shard["lang"], pa.array(model.languages)).to_numpy()
        sample_weights = priors[labels] / np.bincount(labels)[labels]
        weights = Weights(model.weights.copy())
        grad_sq_sum = np.ones_like(model.weights)
        for _ in range(_STEPS_PER_EPOCH):
            batch, lengths, targets = _splice_passages(
                rng, words, labels, sample_weights / sample_weights.sum()
            )
            gradient = weights.gradient(
                Features.of(batch, model.lexicons), lengths, targets
            )
            grad_sq_sum += gradient**2
            weights.matrix += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
        return pa.table({"shard": shard_ids[:1], "weights": [weights.matrix.tobytes()]})

    # Replicate each language's first passages to all shards, so every shard sees rare languages.
    own_shard = F.array(F.col("number") % _SHARDS)
    all_shards = F.sequence(F.lit(0), F.lit(_SHARDS - 1))
    shards = F.explode(
        F.when(F.col("number") <= _SEQUENCES_PER_STEP, all_shards).otherwise(own_shard)
    )
    sharded_df = passages.withColumn("shard", shards).repartition(4 * _SHARDS, "shard")
    weights_df = sharded_df.groupBy("shard").applyInArrow(
        train_shard, "shard int, weights binary"
    )
    weight_rows = sorted(weights_df.collect())
    matrices = [np.frombuffer(row.weights, np.float32) for row in weight_rows] or [
        model.weights
    ]
    return np.mean(matrices, axis=0).reshape(model.weights.shape)


def _splice_passages(
    rng: np.random.Generator,
    passages: pa.ListArray,
    labels: np.ndarray,
    probs: np.ndarray,
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Splice random passage suffixes into sequences and return their words, lengths and labels."""
    indices = rng.choice(
        len(labels), (_SEQUENCES_PER_STEP, _PASSAGES_PER_SEQUENCE), p=probs
    )
    for i in range(1, _PASSAGES_PER_SEQUENCE):
        prev_lang = labels[indices[:, i - 1]]
        same_lang_indices = rng.integers(
            labels.searchsorted(prev_lang), labels.searchsorted(prev_lang, "right")
        )
        indices[:, i] = np.where(
            rng.random(len(same_lang_indices)) < _SWITCH_PROBABILITY,
            indices[:, i],
            same_lang_indices,
        )

    offsets = passages.offsets.to_numpy()
    indices = indices.ravel()
    starts = rng.integers(offsets[indices], offsets[indices + 1])
    sizes = offsets[indices + 1] - starts
    words = pc.utf8_lower(passages.values.take(concat_ranges(starts, sizes)))
    lengths = sizes.reshape(-1, _PASSAGES_PER_SEQUENCE).sum(axis=1)
    return words, lengths, np.repeat(labels[indices], sizes)


def _predict_languages(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    is_determined = has_letter.to_numpy(zero_copy_only=False) & bool(model.languages)
    rows = list_parent_indices(tokens.value_lengths().to_numpy())
    is_word = (pc.binary_length(tokens.values).to_numpy() > 0) & is_determined[rows]
    words, rows = tokens.values.filter(is_word).dictionary_encode(), rows[is_word]
    lengths = np.bincount(rows, minlength=len(texts))
    word_ids = words.indices.to_numpy()

    marginals = np.zeros((0, 1))
    if len(words):
        weights = Weights(model.weights)
        scores = weights.scores(
            Features.of(pc.utf8_lower(words.dictionary), model.lexicons)
        )
        factors = potentials(scores).take(word_ids, axis=0)
        marginals = ForwardBackward(factors, lengths, weights.transitions).marginals()

    word_has_letter = pc.match_substring_regex(words.dictionary, r"\pL").to_numpy(
        zero_copy_only=False
    )[word_ids]
    totals = np.array(
        [
            np.bincount(rows, probs * word_has_letter, len(texts))
            for probs in marginals.T
        ]
    )
    lang_codes = pa.array([*model.languages, UNDETERMINED])
    doc_labels = np.where(is_determined, totals.argmax(axis=0), len(model.languages))

    word_labels = marginals.argmax(axis=1)
    positions = concat_ranges(0, lengths)
    is_span_start = flag_run_starts(rows, word_labels)
    spans = struct_column(
        start=positions[is_span_start],
        end=positions[np.roll(is_span_start, -1)] + 1,
        lang=lang_codes.take(word_labels[is_span_start]),
    )
    return struct_column(
        lang_pred=lang_codes.take(doc_labels),
        score=totals.max(axis=0) / np.where(is_determined, totals.sum(axis=0), 1),
        lang_spans=list_column(
            np.searchsorted(rows[is_span_start], np.arange(len(texts) + 1)), spans
        ),
    )
