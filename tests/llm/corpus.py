"""Builders for small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starkeep.sources.literal import create_literal_df

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "label",
    "suspect",
    "position",
    "hash",
    "_block",
    "keep_id",
    "odd.`name",
]


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate synthetic words. Shorter words repeat more often."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(seed: object, num_words: int = 80) -> str:
    """Generate sentences of synthetic words."""
    words = generate_words(seed, num_words)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    rng = random.Random(str(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"x{rng.randrange(10**5)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs."""
    return create_literal_df(spark, rows, "doc_id long, text string")


def make_labels_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, label int")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Append `CONFLICTING_COLUMNS` and `extra_columns`, each with its own name as its value."""
    return df.select(
        "*", *[lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)]
    )
