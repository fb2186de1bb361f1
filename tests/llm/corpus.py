"""Helpers for building small test corpora. All texts and addresses are synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"

COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "it"],
    "de": ["der", "die", "und", "zu", "den", "das", "für", "von"],
}
SYLLABLES = [
    "ba",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vek",
    "on",
    "ip",
    "dra",
    "ul",
    "fen",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate sentences that mix random pseudo-words with the language's stop words."""
    rng, words = random.Random(seed), []
    for position in range(n_words):
        word = (
            rng.choice(COMMON_WORDS[lang])
            if rng.random() < 0.4
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        words.append({0: word.title(), 11: f"{word}."}.get(position % 12, word))
    return " ".join(words)


def make_documents(spark: SparkSession, texts: list, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from strings (ids start at 0) or (doc_id, text[, lang[, source]]) tuples."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return frame(
        spark, DOCUMENTS_SCHEMA, [row + ("en", "web")[len(row) - 2 :] for row in rows]
    ).repartition(partitions)


def make_pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a pages DataFrame from (page_id, url, html) tuples."""
    return frame(spark, PAGES_SCHEMA, rows).repartition(3)


def add_conflicting_columns(table: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output or temporary columns, or need quoting."""
    names = [
        "row",
        "kept",
        "Size",
        "ids",
        "host",
        "shard",
        "copies",
        "weight",
        "text_hash",
        "_key",
        "block",
        "a.b`c",
    ]
    return table.select("*", *(F.lit(f"own {name}").alias(name) for name in names))
