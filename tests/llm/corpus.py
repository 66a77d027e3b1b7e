"""Synthetic test text and pure-Python reference implementations of the operators' logic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "no break space\x85here",
    "Ünï 日本語 🎬 İx",
    "nul\x00byte ends\x1f",
]


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text with new ones."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def add_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal string column for each name, using the name as its value."""
    return df.withColumns({name: F.lit(name) for name in names})


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def shingles(words: Sequence[str], size: int) -> set[tuple[str, ...]]:
    return set(windows(words, min(size, len(words)))) if words else set()
