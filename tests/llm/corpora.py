"""Small test corpora with duplicates, shared passages and edge cases. All texts are synthetic."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from txnrisk.sources.small import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "one two",
    "Ünï cödé 漢字 😀 no break thin space nul\x00byte unit\x1fseparator",
    "ünï cödé 漢字 😀 no break thin space nul\x00byte unit\x1fseparator",
    "a" * 3000,
    "ab " * 700,
    "\n\nleading and trailing white space all around these few words of text  \n",
]


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], f"{name}.json")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    return [
        f"w{rng.randrange(vocabulary)}{'é' * rng.randrange(2) * 4}"
        for _ in range(n_words)
    ]


def generate_overlapping_texts(
    seed: int, count: int = 120, vocabulary: int = 5000
) -> list[str | None]:
    """Generate random texts, exact duplicates, chains of near-duplicates and shared passages."""
    rng, texts = random.Random(seed), []
    shared_passage = generate_words(rng, 70, vocabulary)
    for _ in range(count):
        words, draw = (
            generate_words(rng, rng.randrange(1, 160), vocabulary),
            rng.random(),
        )
        if texts and draw < 0.45:
            words = list(rng.choice(texts))
            for _ in range(rng.randrange(4)):
                pos = rng.randrange(len(words))
                words[pos : pos + 1] = generate_words(
                    rng, rng.randrange(1, 3), vocabulary
                )
        elif texts and draw < 0.8:
            source = shared_passage if draw < 0.65 else rng.choice(texts)
            pos = rng.randrange(len(words))
            start = rng.randrange(8)
            words[pos:pos] = source[start : start + rng.randrange(5, 90)]
        texts.append(words)
    joined = [rng.choice([" ", " ", " ", "\n", "  "]).join(words) for words in texts]
    return joined + EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[-3:]


def assign_doc_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Assign sparse IDs to the texts, including negative IDs and IDs that exceed 32 bits."""
    texts = list(texts)
    ids = random.Random(0).sample(range(-len(texts), 2 * len(texts)), len(texts))
    return {doc_id * 10**9: text for doc_id, text in zip(ids, texts, strict=True)}


def create_documents_df(spark: SparkSession, texts: dict | list[tuple]) -> DataFrame:
    """Create a documents DataFrame from IDs and texts, with a fixed language and source."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA)


def collect_by_id(df: DataFrame, *columns: str) -> dict[int, tuple]:
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
