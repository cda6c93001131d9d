"""Helpers for building small test corpora. All text is generated from random letters."""

import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offerloom.llm import documents, multi_index, near_dedup, sharding, shingles
from offerloom.operators import joins
from offerloom.runtime import create_small_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "document row copies repeats place kept score label content size cell rate target digest "
    "node shard slot ids offset owner payload vector rule host a.b"
).split()

_WORD_RNG = random.Random(0)
WORDS = [
    "".join(_WORD_RNG.choices("etaoinshrdlé", k=_WORD_RNG.randint(2, 9)))
    for _ in range(3_000)
]


def prose(seed: int, n_words: int) -> str:
    """Generate text of random words with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3], k=n_words)
    return "".join(rng.choice(WORDS) + separator for separator in separators).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, plus clashing columns."""
    full_rows = [(row[0], row[1], None, (*row, "web")[2], None) for row in rows]
    return with_clashing_columns(create_small_df(spark, full_rows, SCHEMA))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [lit("extra").alias(name) for name in CLASHING_NAMES]
    return df.repartition(3).select("*", *extra_columns)


@contextmanager
def tiny_portions() -> Iterator[None]:
    """Lower all size limits so that small tables exercise the large-scale code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
        patch.setattr(joins, "ROWS_PER_SALT", 5)
        patch.setattr(documents, "COPIES_AT_ONCE", 4)
        patch.setattr(shingles, "BLOCK_TEXTS", 25)
        patch.setattr(shingles, "MAX_FAN_OUT", 3)
        patch.setattr(near_dedup, "CHUNK_TEXTS", 6)
        patch.setattr(multi_index, "SHARD_VALUES", 800)
        patch.setattr(multi_index, "BLOCK_QUERIES", 12)
        patch.setattr(sharding, "LARGEST_GROUPS", 12)
        patch.setattr(sharding, "LANE_GROUPS", 150)
        yield
