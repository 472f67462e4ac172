"""Compare results with expected rows and with DuckDB's."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from logspike.plans import sql
from logspike.sources.tables import TABLE_SCHEMAS

_DUCKDB_TYPES = {
    "int": "INTEGER",
    "string": "VARCHAR",
    "array<string>": "VARCHAR[]",
}


def parametrize_queries(*names: str) -> pytest.MarkDecorator:
    """Give a test the ``result`` of each of these named queries."""
    return pytest.mark.parametrize("name", names)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the tables in ``folder`` as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(str(Path(folder) / f"{name}.parquet")).create_view(name)
    return connection


def fetch_sql_rows(folder: str, body: str) -> list[tuple]:
    """The rows of a statement that may use the library's SQL parts."""
    with connect_duckdb(folder) as connection:
        return connection.sql(sql.prepend_ctes(body)).fetchall()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """The rows in a fixed order, with timestamps in UTC and without a zone."""
    chosen = result.select(list(columns)) if columns else result
    table = chosen if isinstance(chosen, pa.Table) else chosen.toArrow()
    values = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return _sort_rows(zip(*values))


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Check that ``result`` holds just these rows, in any order."""
    found = collect_sorted_rows(result)
    wanted = _sort_rows(expected)
    for left, right in zip(found, wanted):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(found) == len(wanted)


def assert_matches_sql(result: pa.Table, folder: str, statement: str) -> None:
    """Check names, types and rows against the statement's."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(statement)
        assert result.column_names == expected.columns
        kinds = (
            field.dataType.simpleString() for field in from_arrow_schema(result.schema)
        )
        types = [_DUCKDB_TYPES.get(kind, kind.upper()) for kind in kinds]
        assert types == [str(kind) for kind in expected.types]
        assert_rows(result, expected.fetchall())


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by the exact columns first, so that rounding in a float cannot reorder rows."""

    def key(row: tuple) -> tuple:
        exact = [repr(value) for value in row if not isinstance(value, float)]
        return exact, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
