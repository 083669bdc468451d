"""Reference implementations of the queries in plain DuckDB SQL.

The files in ``sql`` are written for clarity rather than scale, and the tests compare each query with
its SQL file. A file may reference the input tables and, by name, the result of any other file. A
``{name}`` placeholder inlines that file as a subquery, so it can read tables defined by the including file.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_templates() -> dict[str, str]:
    entries = (files(__package__) / "sql").iterdir()
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in entries
    }


def _expand_sql_template(name: str) -> str:
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{_expand_sql_template(match[1])})",
        _load_sql_templates()[name],
    )


def names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_templates())


def build_sql_statement(name: str) -> str:
    """Build a self-contained SQL statement for a definition, including its dependencies as CTEs."""
    cte_names: list[str] = []

    def add_with_dependencies(definition_name: str) -> None:
        for dependency in re.findall(
            r"\b(?:FROM|JOIN)\s+(\w+)", _expand_sql_template(definition_name)
        ):
            if dependency in _load_sql_templates() and dependency not in cte_names:
                add_with_dependencies(dependency)
        cte_names.append(definition_name)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_expand_sql_template(cte_name)})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
