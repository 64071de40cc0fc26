"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import frame

SYLLABLES = "ka lo mi ren tu vé sha por Ni ß ü do".split()

CONFLICTING_COLUMNS = (
    "id",
    "variant",
    "_id",
    "_value",
    "_found",
    "row",
    "others",
    "rank",
    "odd.name",
)
"""Column names that could collide with an operator's temporary columns."""

Rows = list[tuple[int | None, str | None]]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES, k=rng.randint(2, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def edge_case_rows() -> Rows:
    """Return null, empty, blank and long texts; null, shared and negative IDs; a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, generate_text(9004, 30_000)),
        (9005, "x" * 20_000),
        (9006, "Ünïcödé İ ǅ ẞ 漢字 🙂 a b c\x00d é <|endoftext|> it's 2024"),
        (None, generate_text(9007, 60)),
        (None, None),
        (9008, generate_text(9008, 60)),
        (9008, generate_text(9008, 60)),
        (9009, generate_text(9009, 60)),
        (9009, generate_text(9010, 60)),
        (-5, generate_text(9011, 60)),
    ]


def documents(spark: SparkSession, rows: Rows, *extra_columns: str) -> DataFrame:
    """Create a documents DataFrame with `CONFLICTING_COLUMNS` and `extra_columns` set to "mine"."""
    passthrough_columns = [
        F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)
    ]
    return frame(spark, "doc_id long, text string", rows).select(
        "*", *passthrough_columns
    )


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, asserting unique column names and unchanged passthrough columns."""
    rows = df.toArrow().to_pylist()
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def rank_of(doc_id: int | None) -> float:
    return float("-inf") if doc_id is None else doc_id


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lower_ascii(text))
