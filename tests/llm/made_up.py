"""Synthetic test data built from random syllables."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba ce di fo gu ha je ki mo nu pa re si to vu wa".split()

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "\n\n",
    "x",
    "\x00",
    "Ünï ÇÖDE 字 😀 é  end",
    "<|endoftext|> it's 1",
]


def words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def make_sentence(rng: random.Random, n_words: int) -> str:
    return " ".join(words(rng, n_words))


def make_lines(rng: random.Random, n_lines: int) -> list[str]:
    return [make_sentence(rng, 10) for _ in range(n_lines)]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]], *extra_cols: str
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus ``extra_cols``, each filled with its own column name."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"`{name}` string" for name in extra_cols)]
    )
    return spark.createDataFrame([(*row, *extra_cols) for row in rows], schema)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
