"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.helpers import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "id key _key _found_key _value _route _range _row row digest salt content members size words "
    "kind start end span found votes node root prefix weight toxic"
).split()


def make_documents(texts) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        name for name in [*CONFLICTING_COLUMNS, "dotted.name"] if name not in df.columns
    ]
    return df.select("*", *[F.lit(name).alias(name) for name in extra_cols])


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    table = df.toArrow()
    for name in [*CONFLICTING_COLUMNS, "dotted.name"]:
        assert set(table[name].to_pylist()) == {name}


def generate_words(rng: random.Random, n_words: int, n_syllables: int = 3) -> list[str]:
    syllables = [consonant + vowel for consonant in "bdklmnrt" for vowel in "aeiou"]
    return ["".join(rng.choices(syllables, k=n_syllables)) for _ in range(n_words)]


def generate_text(rng: random.Random, n_words: int, n_syllables: int = 3) -> str:
    return " ".join(generate_words(rng, n_words, n_syllables))


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))
