"""Small corpora for tests. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.operators.summaries import create_small_df
from tests.support import assert_rows, rows_of

_SYLLABLES = "ba ke mi no ru sa te vo wu zi ple gra shen tor é ñu".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate text of ``n_words`` random words. Texts from different seeds share almost no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        + ("." if rng.random() < 0.1 else "")
        for _ in range(n_words)
    )


def replace_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


# Nulls in every column, blank texts, unusual whitespace and characters, a very long text, duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (901, None, "a"),
    (902, "", None),
    (903, " \t\r\n\x0b\x0c \n", "b"),
    (None, "a row without an id", "a"),
    (
        904,
        "Größe\xa0naïve 東京\u2003\U0001f600 İstanbul\x00nul\x1cunit\x85next\r\nline\n",
        None,
    ),
    (905, generate_text(905, 30_000).replace(". ", ".\n"), "b"),
    (906, "x" * 5_000 + " " + "é" * 300, "a"),
    (907, "the same row twice", "a"),
    (907, "the same row twice", "a"),
    (908, "one id", "a"),
    (908, "with two texts", "b"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, source) tuples."""
    return create_small_df(
        spark,
        [(*row, "a")[:3] for row in rows],
        "doc_id long, text string, source string",
    ).coalesce(3)


def with_extra_columns(docs: DataFrame, column_names: str) -> DataFrame:
    """Add a literal column for each space-separated name, using the name as its value."""
    return docs.withColumns({name: F.lit(name) for name in column_names.split()})


def assert_query_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = pa.table(connection.sql(sql))
    assert result.columns == expected.column_names
    assert_rows(result, rows_of(expected))
