"""Reference SQL implementations of each job's output, run against the extracts.

Each package's ``sql`` folder has one DuckDB statement per result, written for clarity rather
than scale. The tests run them to cross-check the Spark code. A statement may select from any
other by name if it declares the dependency in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def has_statement(name: str) -> bool:
    """Return whether a SQL statement exists for the result ``name``."""
    return name in _list_sql_files()


def build_statement(name: str) -> str:
    """Build the SQL for ``name``, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    return [
        cte_name
        for dependency in (uses_match[1].split(", ") if uses_match else [])
        for cte_name in _resolve_dependencies(dependency)
    ] + [name]


def _read_sql(name: str) -> str:
    return _list_sql_files()[name].read_text(encoding="utf-8")


@cache
def _list_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
