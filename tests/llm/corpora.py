"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.frames import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id row number spans parts found more kept host n_words mentions sketch size content owner "
    "file tokens p toxic score count group component_id shard lot _salt _id _place"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random lowercase words. Different seeds share no long word sequences."""
    rng = random.Random(seed)
    syllables = [a + b for a in "klmnprstvz" for b in "iouy"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def create_documents_df(spark: SparkSession, texts: Iterable) -> DataFrame:
    """Create a documents DataFrame from texts (ids by position) or (id, text[, source]) tuples."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)]
    full_rows = [
        (i, text, None, *(source or ["site"]), len(text or ""))
        for i, text, *source in rows
    ]
    return create_literal_df(spark, full_rows, DOCUMENTS_SCHEMA)


def make_edge_case_rows(sample: str) -> list[tuple]:
    """Return null, empty, blank and very long texts, and ``sample`` with null and duplicate ids."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c"),
        (904, f"{generate_text(904, 60_000)} {sample}"),
        *[(905, sample)] * 2,
        (906, sample),
        (906, "É ß 𝒳 KK ﻿"),
        (None, sample),
        (None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns({name: lit("extra") for name in extra_columns})


def assert_rows_equal(actual: Iterable, expected: Iterable) -> None:
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
