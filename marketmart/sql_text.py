"""DuckDB SQL equivalents of the named queries, used to cross-check their results.

Each package stores its statements in `sql/<name>.sql`. A statement can reference any other
statement by name, as if it were a table.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text()
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _load_statements()


def build_sql(name: str) -> str:
    """Return the named statement with its transitive dependencies prepended as CTEs."""
    dependencies: list[str] = []

    def collect_dependencies(statement_name: str) -> None:
        for table in _TABLE_REFERENCE_PATTERN.findall(
            _load_statements()[statement_name]
        ):
            if has_sql(table) and table not in dependencies:
                collect_dependencies(table)
                dependencies.append(table)

    collect_dependencies(name)
    if not dependencies:
        return _load_statements()[name]
    ctes = ",\n".join(
        f"{table} AS (\n{_load_statements()[table]})" for table in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_load_statements()[name]})"
