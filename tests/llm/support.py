"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gradewood.session import create_local_df

DOCUMENTS_DDL = "doc_id long, text string"
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "_work0 doc first fingerprint count score order toxic features place source rules blob_id "
    "holder item shingle hash start length ids rank part bucket counts"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two Words",
    "é 😀 ﻿  ΣΑΣ İ",
    "a\x00b\x1c c",
]


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return create_local_df(spark, list(enumerate(texts)), DOCUMENTS_DDL)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [name for name in CONFLICTING_COLUMNS if name not in df.columns]
    return df.withColumns({name: lit("mine") for name in missing_columns})


def generate_text(n_words: int, seed: int) -> str:
    rng = random.Random(seed)
    syllables = "ba ko mi ré tu sha lin or ess ñu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_word(text: str, position: int) -> str:
    """Return `text` with the word at `position` replaced."""
    words = text.split(" ")
    words[position] = f"changed{position}"
    return " ".join(words)
