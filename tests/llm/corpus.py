"""Small test corpora. All words and texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé qui ro sü ta ve wi xo zu".split()
VOCABULARY = [first + second for first in _SYLLABLES for second in ["", *_SYLLABLES]]


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate ``num_words`` random words, formatted as two ten-word sentences per line."""
    words = Random(seed).choices(VOCABULARY, k=num_words)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 2]) for i in range(0, len(sentences), 2)
    )


# Covers nulls in every column, empty and long texts, special characters, and duplicate texts, rows and IDs.
EDGE_CASE_ROWS = [
    (1, generate_text(1), "en", "web", 1),
    (1, generate_text(1), "en", "web", 1),
    (2, generate_text(1), "en", "books", 1),
    (3, generate_text(3), None, None, None),
    (3, generate_text(4), "de", "web", 0),
    (None, generate_text(5), "fr", "web", 0),
    (-7, None, "en", "web", None),
    (8, "", "en", "", 0),
    (9, " \t\r\n\x0b\x0c ", "en", "books", 7),
    (10, "One", "en", "books", 3),
    (11, "ÉCOLE İ 😀 日本語。\u00a0a\u2028b\x00c  <|endoftext|> ▁ </s> ", "zz", "ü", 9),
    (2**63 - 1, generate_text(6, 60_000), "en", "books", 9),
    (12, "x" * 20_000, "en", "web", 9),
    (None, None, None, None, None),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def make_edge_case_documents(spark: SparkSession, *conflicting_cols: str) -> DataFrame:
    """Build the edge-case documents, adding ``conflicting_cols`` and a dotted column, all set to "mine"."""
    extra_cols = (
        lit("mine").alias(name) for name in (*conflicting_cols, "dotted.name")
    )
    return make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).select("*", *extra_cols)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in records(df)}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
