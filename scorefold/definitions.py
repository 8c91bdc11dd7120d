"""Reference implementations of the jobs in plain DuckDB SQL, assuming the default scheme.

The ``sql`` directories next to the jobs contain one statement per file. A statement can reference the input tables,
and other statements by file name. Tests compare job output against these queries, and auditors can use them to verify
published figures without Spark. They favour readability over scalability.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from importlib.resources import files


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dirs = (
        files("scorefold").joinpath(package, "sql")
        for package in ("plans", "streaming")
    )
    paths = (path for sql_dir in sql_dirs for path in sql_dir.iterdir())
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }


def prepend_ctes(query: str, overrides: Mapping[str, str] | None = None) -> str:
    """Make a query self-contained by prepending its direct and transitive dependencies as CTEs.

    Args:
        overrides: Replacement SQL by statement name, such as a restated feed for ``load_feed``.
    """
    statements = _load_sql_statements() | dict(overrides or {})
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in statements and name not in dependencies:
                collect_dependencies(statements[name])
                dependencies[name] = statements[name]

    collect_dependencies(query)
    ctes = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if dependencies else query


def build_definition_query(
    name: str, overrides: Mapping[str, str] | None = None
) -> str:
    """Return the named statement as a query that depends only on the input tables."""
    return prepend_ctes(_load_sql_statements()[name], overrides)
