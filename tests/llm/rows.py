"""Small tables for the tests; all texts in them are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Columns that operators add themselves, to see that clashing names do no harm.
EXTRA = ("n_words", "score", "class_id", "ids", "label", "value")


def documents(spark: SparkSession, texts: list[str | None], first: int = 0, extra: bool = True) -> DataFrame:
    """One document for each text, numbered from ``first``, with columns of clashing names."""
    columns = ", ".join(f"{c} string" for c in EXTRA) if extra else "lang string"
    rows = [(i + first, t, *["x"] * (len(EXTRA) if extra else 1)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {columns}")


def prose(words: int, seed: int) -> list[str]:
    """Made-up words in random order."""
    rng = random.Random(seed)
    return ["".join(rng.choice(("an", "ber", "co", "dü", "el", "fo")) for _ in range(rng.randint(1, 4))) for _ in range(words)]


#: Null, empty, without words, one word, a very long word, and a repeated text.
ODD = [None, "", " \n\t", "!!! ???", "word", "x" * 70_000, "Same text here.", "Same text here.", "\x00 nul \U0001f600 emoji"]
