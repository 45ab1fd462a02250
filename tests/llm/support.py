"""Helpers for building small test corpora. All texts, addresses and labels are synthetic."""

import hashlib
import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleettrail.sources.dataset import table_path
from tests.support import assert_same_rows, frame, collect_tuples

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  padded\n\nlines \r\n and\ttabs  ",
    "Ünï ÇÖDÉ 漢字 かな 🙂 é İ ß",
    "wide    　\n  \u0085  spaces \x1c \x1f end ",
    "nul\x00byte \x00 it's we'll 12,5 #*$%&|<>",
    "x" * 700,
    "la " * 400,
]


def make_docs(spark: SparkSession, rows: list) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from plain texts numbered from 0."""
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return frame(spark, DOCS_SCHEMA, pairs)


def generate_text(seed: int, n_words: int, vocab_size: int = 100_000) -> str:
    """Generate one line of random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(n_words))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"new{index}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def sort_in_corpus_order(rows: list[tuple]) -> list[tuple]:
    """Sort rows by ID with nulls last, then by the MD5 hash of the text."""
    sorted_by_hash = sorted(
        rows, key=lambda row: hashlib.md5((row[-1] or "").encode()).digest()
    )
    return sorted(sorted_by_hash, key=lambda row: (row[0] is None, row[0] or 0))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with output and intermediate columns, each set to its own name."""
    names = (*names, "_fields", "_row_key", "row", "count", "a.b")
    return df.withColumns({name: lit(name) for name in names})


def assert_matches_corpus_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the result matches a DuckDB query, comparing only the columns that query returns."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    expected_rows = (tuple(row.values()) for row in expected.to_pylist())
    assert_same_rows(collect_tuples(result, *expected.column_names), expected_rows)
