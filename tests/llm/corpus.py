"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "kept",
    "row",
    "n_words",
    "count",
    "topic",
    "shard",
    "component",
    "a.b c",
)

EDGE_CASE_TEXTS = [None, "", " \t\n\v\f\r", "one", "É é ǅ x", "😀 \0 😀", "a b", "A B"]

_COMMON_WORDS = ["the", "of", "and", "a", "to", "in", "is", "it"]
_SYLLABLES = [
    "ba",
    "re",
    "mo",
    "ti",
    "lun",
    "ska",
    "ve",
    "dor",
    "ñe",
    "pi",
    "gra",
    "us",
]


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic sentences with almost no n-gram overlap between different seeds."""
    rng = random.Random(seed)

    def make_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randrange(2, 5)))

    sentences = [
        [make_word() for _ in range(min(12, n_words - offset))]
        for offset in range(0, n_words, 12)
    ]
    return " ".join(f"{' '.join(sentence).capitalize()}." for sentence in sentences)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with zero-based ids and three partitions."""
    rows = [
        (n, text, "en", f"src{n % 3}", len(text or "")) for n, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a documents DataFrame of edge cases.

    Covers nulls in every schema column, a duplicate row, a duplicate id, a very long text and
    conflicting column names.
    """
    rows = [
        (1, prose(1, 80), "en", "web", 1),
        (1, prose(1, 80), "en", "web", 1),
        (2, prose(2, 80), None, None, None),
        (2, prose(3, 80), "fr", "web", 1),
        (None, prose(4, 80), "en", "web", 1),
        (3, None, "en", "web", None),
        (4, "", "en", "web", 0),
        (5, prose(5, 150_000), "en", "books", 1),
    ]
    extra_columns = (f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr("*", *extra_columns)


def run_reference_sql(sql: str, **tables: DataFrame) -> pa.Table:
    """Run `sql` in DuckDB against the given tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()
