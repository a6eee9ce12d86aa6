"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The SQL files live in the ``sql`` folders next to the queries and provide expected results for the
tests. A file declares its dependencies on its first line, for example ``-- uses: raw_delta``.
"""

from __future__ import annotations

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses: "
_SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def list_definitions() -> list[str]:
    return list(_SQL_FILES)


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str, alias: str) -> None:
        sql = _SQL_FILES[query_name].read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            for dependency in (
                sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(", ")
            ):
                dep_name, _, dep_alias = dependency.partition(" as ")
                add_cte(dep_name, dep_alias or dep_name)
        ctes.setdefault(alias, sql)

    add_cte(name, name)
    cte_clauses = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
