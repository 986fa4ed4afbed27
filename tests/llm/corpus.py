"""Helpers for building small synthetic corpora."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 !?",
    "Two WORDS",
    "nul\x00byte\x1cand\x85odd\xa0spaces here",
    "İstanbul ÄÖÜ straße Ελληνικά 漢字かな 🙂🙃 é",
    "it's  we'll   they'VE\n\n\n  indented \n",
]


def vocabulary(
    seed: int, size: int = 2000, letters: str = string.ascii_lowercase
) -> list[str]:
    """Generate ``size`` random words from ``letters``."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(size)]


WORDS = vocabulary(0)


def prose(chance: random.Random, num_words: int, words: list[str] = WORDS) -> str:
    """Return ``num_words`` random words joined by spaces."""
    return " ".join(chance.choices(words, k=num_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at zero."""
    return create_documents_df(spark, list(enumerate(texts)))


def create_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's own, plus one with a dotted name."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*names, "described", "a.b")}
    )
