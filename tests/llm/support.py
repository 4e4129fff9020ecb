"""Synthetic documents and test helpers, including edge-case rows and columns that every operator must handle."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMNS = [
    "row",
    "row_key",
    "copy",
    "count",
    "words",
    "hits",
    "text_key",
    "doc",
    "data",
    "node",
    "size",
    "_word",
    "a.`b",
]


def generate_words(length: int, seed: int) -> list[str]:
    """Generate a sequence of random words that is unlikely to repeat any trigram."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randint(2, 11)))
        for _ in range(length)
    ]


def text(*parts: Iterable[str]) -> str:
    """Join word lists into a single space-separated string."""
    return " ".join(word for part in parts for word in part)


def replace_words(words: list[str], *positions: int) -> list[str]:
    """Return a copy of ``words`` with the words at the given positions replaced."""
    return [
        f"{word}{position}x" if position in positions else word
        for position, word in enumerate(words)
    ]


def make_edge_case_rows(first_id: int = 1000, long_words: int = 60_000) -> list[tuple]:
    """Build ``(doc_id, text, source)`` rows covering nulls, duplicates, and empty, blank and very long texts."""
    duplicate_row = (first_id + 4, text(generate_words(30, 901)), "web")
    return [
        (first_id, None, "web"),
        (first_id + 1, "", None),
        (first_id + 2, " \t\r\n\x0b\x0c", ""),
        (first_id + 3, text(generate_words(long_words, 902)), "books"),
        duplicate_row,
        duplicate_row,
        (None, text(generate_words(30, 903)), "web"),
        (None, None, None),
        (first_id + 5, "\x00 😀 İK ÉÉ", "web"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *output_columns: str
) -> DataFrame:
    """Create a multi-partition documents DataFrame that also has ``COLLIDING_COLUMNS`` and ``output_columns``."""
    full_rows = [(*row, "web")[:3] for row in rows]
    return with_colliding_columns(
        create_df(spark, "doc_id bigint, text string, source string", full_rows),
        *output_columns,
    ).coalesce(3)


def with_colliding_columns(rows: DataFrame, *output_columns: str) -> DataFrame:
    """Add ``COLLIDING_COLUMNS`` and ``output_columns``, each with its own name as its value."""
    return rows.select(
        "*",
        *(F.lit(name).alias(name) for name in [*COLLIDING_COLUMNS, *output_columns]),
    )


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    """Assert that ``rows`` is non-empty and every row retains its input values in the colliding columns."""
    assert rows and all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def split_on_whitespace(value: str | None) -> list[str]:
    """Split a string on ASCII whitespace."""
    return [word.decode() for word in (value or "").encode().split()]


def tokenize_normalized(value: str | None) -> list[str]:
    """Lowercase A-Z and tokenize into runs of letters, digits and non-ASCII characters."""
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (value or "").encode().lower().decode()
    )


def find_consecutive_runs(positions: Iterable[int]) -> list[dict]:
    """Merge consecutive positions into maximal half-open ranges."""
    covered = set(positions)
    starts, inclusive_ends = (
        sorted(pos for pos in covered if pos + step not in covered) for step in (-1, 1)
    )
    return [
        {"start": start, "end": last + 1}
        for start, last in zip(starts, inclusive_ends, strict=True)
    ]


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(rows: DataFrame) -> None:
    """Assert that the physical plan runs no Python code on the executors."""
    assert not re.search("Python|InArrow|InPandas|ExistingRDD", get_physical_plan(rows))
