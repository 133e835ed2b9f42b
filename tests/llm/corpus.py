"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanflow.session import create_small_dataframe
from tests.support import assert_same_rows, run_sql

LONG_TEXT = " ".join(f"w{n}" for n in range(200_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (4, "one"),
    (5, "Größe 日本語 😀 \x00 İ"),
    (6, LONG_TEXT),
    (7, "x" * 300_000),
    (None, "a text without an id"),
    (None, None),
    (2**62, "the largest id"),
    (-5, "a negative id"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "label",
    "score",
    "count",
    "key",
    "size",
    "rate",
    "path",
    "a",
    "_salt",
    "x.y",
)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition documents DataFrame with ``source`` and ``CONFLICTING_COLUMNS``."""
    docs_df = create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(
        3
    )
    return docs_df.select(
        "*", *(F.lit("extra").alias(name) for name in ("source", *CONFLICTING_COLUMNS))
    )


def words(rng: random.Random, num_words: int) -> list[str]:
    letters = "abcdefghiklmnoprstuw"
    return [
        "".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random words, with a few sentences per line."""
    sentences = (
        " ".join(words(rng, 10)).capitalize() + "." for _ in range(num_words // 10)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences)


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    """Replace, insert or delete words at random positions."""
    result = list(original)
    for _ in range(num_edits):
        position = rng.randrange(max(len(result), 1))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        result[position : position + num_removed] = words(rng, num_added)
    return result


def assert_matches_corpus_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches ``sql`` run on the documents in ``data_dir``.

    Only the columns returned by the query are compared.
    """
    expected = run_sql(
        sql, data_dir, documents=pq.read_table(f"{data_dir}/documents.parquet")
    )
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)
