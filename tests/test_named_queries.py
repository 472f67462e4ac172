"""Tests that every named query is documented."""

from pathlib import Path

import pytest

from logspike.plans import named_queries, sql

SQL_QUERY_NAMES = sql.list_sql_queries()


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in named_queries() if f"`{name}`" not in query_docs] == []
