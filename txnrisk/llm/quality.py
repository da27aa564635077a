"""Quality rules with thresholds fitted per language and source.

Typical values vary: German words are longer than French ones, and a programming forum has more
symbols than a newspaper. Each signal therefore gets a quantile sketch per peer group (language and
source), and a document fails a rule when it falls outside its group's interquartile range (IQR)
fences. Unlike a percentile cutoff, these fences reject nothing from an entirely clean source.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm import quantiles
from txnrisk.llm.arrays import count_per_list, mix64, struct_column
from txnrisk.llm.frames import apply_in_slices, temp_column_name, with_struct_fields
from txnrisk.llm.text import Texts, Words, is_ascii_letter, is_white_space
from txnrisk.operators.joins import join_lookup
from txnrisk.sources.scratch import stored

# Base rules, applied to every language and source.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
)


class QualitySignal(NamedTuple):
    """A ratio of two counts, with flags for whether low or high outliers fail the rule.

    ``least_spread`` is a lower bound on the IQR, for peer groups with little variation.
    """

    count: str
    per: str
    least_spread: float
    fails_low: bool = False
    fails_high: bool = False


QUALITY_SIGNALS = {
    "word_length": QualitySignal(
        "word_chars", "n_words", 0.5, fails_low=True, fails_high=True
    ),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03, fails_high=True),
    "repeated_lines": QualitySignal("n_dup_lines", "n_lines", 0.125, fails_high=True),
    "letters": QualitySignal("n_letters", "word_chars", 0.08, fails_low=True),
}


def add_text_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns, which are all 0 for a null or empty text.

    ``word_chars`` counts the code points in words, and ``n_letters`` those that are ASCII letters
    or non-ASCII. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by a 5-gram that repeats in the text.
    """
    return with_struct_fields(docs, _text_counts_column())


def fit_thresholds(
    counts_df: DataFrame, iqr_factor: float = 3, min_peers: int = 100
) -> DataFrame:
    """Compute the median word count and each signal's fences per language and source.

    Uses all documents that pass the base rules. Fences lie ``iqr_factor`` times the IQR beyond the
    quartiles. A source with fewer than ``min_peers`` documents in a language falls back to that
    language's merged sketches, and a language with too few falls back to the corpus-wide sketches.
    """
    ratios = [
        _signal_ratio(F.col, signal).alias(name)
        for name, signal in QUALITY_SIGNALS.items()
    ]
    wide_df = counts_df.filter(~_fails_base_rules(F.col)).select(
        _peer_group_key().alias("peers"), F.col("n_words").cast("double"), *ratios
    )
    long_df = wide_df.unpivot("peers", ["n_words", *QUALITY_SIGNALS], "signal", "value")
    sketches = stored(quantiles.build_sketches(long_df, ["peers", "signal"], "value"))

    scopes = {
        "own": F.col("peers"),
        "language": F.struct("peers.lang"),
        "corpus": F.lit(0),
    }
    scope_keys = F.array(
        *(F.to_json(F.struct(key.alias(name))) for name, key in scopes.items())
    )
    scoped_df = sketches.select("*", F.posexplode(scope_keys).alias("breadth", "scope"))
    fences = _compute_fences(
        quantiles.merge(scoped_df, ["scope", "signal"]), iqr_factor
    )
    is_usable = (F.col("fences.n_peers") >= min_peers) | (
        F.col("breadth") == len(scopes) - 1
    )
    candidates = (
        scoped_df.select("peers", "breadth", "scope").distinct().join(fences, "scope")
    )
    most_specific_fences = F.min_by("fences", "breadth").alias("fences")
    return candidates.filter(is_usable).groupBy("peers").agg(most_specific_fences)


def apply_quality_rules(counts_df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (names from ``QUALITY_SIGNALS``) and ``kept``.

    A null language or source is treated as a regular value. A value exactly on a fence passes. If
    a document's peer group is missing from ``thresholds``, only the base rules apply.
    """
    joined_df, fences_col = _with_fences(counts_df, thresholds)
    return with_struct_fields(
        joined_df, _evaluate_rules(F.col, F.col(fences_col))
    ).drop(fences_col)


def drop_low_quality(
    docs: DataFrame, iqr_factor: float = 3, min_peers: int = 100
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with the input schema unchanged.

    Null and empty texts are dropped. Text counts are computed twice, which is cheaper than
    shuffling the texts to join them with their rule results.
    """
    thresholds = fit_thresholds(
        add_text_counts(docs.select("lang", "source", "text")), iqr_factor, min_peers
    )
    joined_df, fences_col = _with_fences(docs, thresholds)
    # Wrap the counts in a generator so the optimizer does not inline them into every rule.
    counts_col = temp_column_name()
    joined_df = joined_df.withColumn(
        counts_col, F.explode(F.array(_text_counts_column()))
    )
    rule_results = _evaluate_rules(F.col(counts_col).getField, F.col(fences_col))
    return joined_df.filter(rule_results["kept"]).drop(counts_col, fences_col)


def _peer_group_key() -> Column:
    return F.struct(
        *(F.col(name).cast("string").alias(name) for name in ("lang", "source"))
    )


def _signal_ratio(get_count: Callable[[str], Column], signal: QualitySignal) -> Column:
    return F.try_divide(get_count(signal.count), get_count(signal.per))


def _fails_base_rules(get_count: Callable[[str], Column]) -> Column:
    n_words = get_count("n_words")
    return (n_words < MIN_WORDS) | (
        100 * get_count("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _compute_fences(sketches: DataFrame, iqr_factor: float) -> DataFrame:
    def pivot_signal(signal: str, value: Column) -> Column:
        return F.max(F.when(F.col("signal") == signal, value))

    def build_fence(signal: QualitySignal) -> Column:
        iqr = F.greatest(F.col("high") - F.col("low"), F.lit(signal.least_spread))
        return F.struct("low", "high", (iqr_factor * iqr).alias("margin"))

    probabilities = {"low": 0.25, "median": 0.5, "high": 0.75}
    fences = F.struct(
        F.max("n_values").alias("n_peers"),
        pivot_signal("n_words", F.col("median")).alias("median_words"),
        *(
            pivot_signal(name, build_fence(signal)).alias(name)
            for name, signal in QUALITY_SIGNALS.items()
        ),
    )
    quartiles = quantiles.estimate_quantiles(
        sketches, ["scope", "signal"], probabilities
    )
    return quartiles.groupBy("scope").agg(fences.alias("fences"))


def _with_fences(docs: DataFrame, thresholds: DataFrame) -> tuple[DataFrame, str]:
    """Left-join each peer group's fences and return the result and the fences column name."""
    join_key = temp_column_name()
    fences_col = temp_column_name()
    lookup = thresholds.select(
        F.col("peers").alias(join_key), F.col("fences").alias(fences_col)
    )
    joined_df = join_lookup(
        docs.withColumn(join_key, _peer_group_key()), lookup, join_key, "left"
    )
    return joined_df.drop(join_key), fences_col


def _evaluate_rules(get_count: Callable[[str], Column], fences: Column) -> Column:
    # Widen the margins for short texts, whose ratios average over fewer words and are noisier.
    length_ratio = F.try_divide(fences["median_words"], get_count("n_words"))
    margin_scale = F.sqrt(F.greatest(length_ratio, F.lit(1.0)))

    def check_signal(name: str, signal: QualitySignal) -> Column:
        value = _signal_ratio(get_count, signal)
        margin = fences[name]["margin"] * margin_scale
        too_low = (value < fences[name]["low"] - margin) & signal.fails_low
        too_high = (value > fences[name]["high"] + margin) & signal.fails_high
        return F.when(too_low | too_high, name)

    failed_rules = F.array_compact(
        F.array(*map(check_signal, QUALITY_SIGNALS, QUALITY_SIGNALS.values()))
    )
    return F.struct(
        _fails_base_rules(get_count).alias("base_failed"),
        failed_rules.alias("failed_rules"),
        (~_fails_base_rules(get_count) & (F.size(failed_rules) == 0)).alias("kept"),
    )


def _text_counts_column() -> Column:
    return apply_in_slices(
        _compute_text_counts,
        f"struct<{', '.join(f'{name}:long' for name in COUNTS)}>",
        "text",
    )


def _compute_text_counts(column: pa.Array) -> pa.StructArray:
    texts = Texts.of(column)
    words, data = Words(texts), texts.data
    is_char_start = (data & 0xC0) != 0x80
    is_letter = is_ascii_letter(data) | (data >= 0xC0)
    is_symbol = np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
    lines_per_doc = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.column().to_pylist()
    ]
    return struct_column(
        n_words=words.counts,
        word_chars=count_per_list(is_char_start & ~is_white_space(data), texts.offsets),
        n_symbols=count_per_list(is_symbol, texts.offsets),
        n_dup_lines=np.array([len(lines) - len(set(lines)) for lines in lines_per_doc]),
        n_repeat_words=count_per_list(_in_repeated_window(words), words.offsets),
        n_lines=np.array([len(lines) for lines in lines_per_doc]),
        n_letters=count_per_list(is_letter, texts.offsets),
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.starts_window(REPEAT_WINDOW))
    keys = words.window_hashes(REPEAT_WINDOW)[starts] + mix64(words.rows[starts])
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    duplicate_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    mask = np.zeros(len(words.starts), bool)
    mask[duplicate_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
