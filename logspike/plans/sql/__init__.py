"""Reference implementations of the named queries in plain DuckDB SQL.

``<query>.sql`` computes that query's result by brute force; tests compare the Spark output to it.
Tables are exposed as views of the same name. A first line ``-- uses: a, b`` lists SQL fragments in
``parts/`` to include as common table expressions (CTEs). Output timestamps are timezone-naive UTC.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_DIRECTIVE = "-- uses:"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL file."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load the named query as a self-contained SQL statement."""
    return prepend_ctes((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def prepend_ctes(query: str) -> str:
    """Prepend the CTEs that ``query`` depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for name in (
                first_line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            ):
                cte_sql = (_SQL_DIR / "parts" / f"{name}.sql").read_text(
                    encoding="utf-8"
                )
                collect_dependencies(cte_sql)
                ctes.setdefault(name, cte_sql)

    collect_dependencies(query)
    if not ctes:
        return query
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query}\n)"
