"""Unoptimized DuckDB reference queries that define the expected job results. The tests compare each job against them.

`<job>.sql` reads the input tables as views of the same name. It may also reference the relations in `shared/`, which
are prepended as common table expressions. Result timestamps are timezone-naive UTC.
"""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def get_job_statements() -> dict[str, str]:
    """Return a self-contained reference query for every job that has one, keyed by job name."""
    shared_queries = _read(files(__name__) / "shared")
    return {
        name: _with_shared_ctes(query, shared_queries)
        for name, query in _read(files(__name__)).items()
    }


def _read(folder: Traversable) -> dict[str, str]:
    sql_files = sorted(
        (entry for entry in folder.iterdir() if entry.name.endswith(".sql")),
        key=lambda entry: entry.name,
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def _with_shared_ctes(query: str, shared_queries: dict[str, str]) -> str:
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str, current_cte: str | None) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in shared_queries and name != current_cte and name not in ctes:
                add_dependencies(shared_queries[name], name)
                ctes[name] = f"{name} AS (\n{shared_queries[name]})"

    add_dependencies(query, None)
    return (
        "WITH RECURSIVE " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query})"
        if ctes
        else query
    )
