"""Synthetic texts and tables for the tests."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "row kept spans certain n_words n_tokens ids digest identity overlaps host rule key _key _salt a.b".split()

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "word"),
    (9005, "Ünïcode 😀 ΟΔΟΣ İstanbul é 漢字    x\x00y"),
    (9006, "the same row twice, with more than ten words in its one line"),
    (9006, "the same row twice, with more than ten words in its one line"),
    (9006, "the same id with quite another text"),
    (None, "a row that has no id but is otherwise a perfectly ordinary one"),
    (None, None),
    (-(1 << 63), "the smallest id"),
    ((1 << 63) - 1, "the largest id <|endoftext|> it's  done.\n\n"),
]


def words(rng: random.Random, count: int) -> list[str]:
    syllables = "ba ko mi tu ren sol vi dra pel on gu zet é ñu".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(rng: random.Random, n_words: int) -> str:
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", ".", ".\n"])
        for word in words(rng, n_words)
    )


def substitute_words(
    rng: random.Random, original: Sequence[str], n_substitutions: int
) -> list[str]:
    replacements = dict(
        zip(
            rng.sample(range(len(original)), n_substitutions),
            words(rng, n_substitutions),
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(original)]


def table(spark: SparkSession, rows: Sequence[tuple], *names: str) -> DataFrame:
    """Create a three-partition DataFrame with one long column followed by string columns."""
    schema = pa.schema(
        [(names[0], pa.int64()), *((name, pa.string()) for name in names[1:])]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(names, row)) for row in rows], schema)
    ).repartition(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame with extra columns that test for name collisions."""
    return add_conflicting_columns(table(spark, rows, "doc_id", "text"))
