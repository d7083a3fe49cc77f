"""Reference SQL (DuckDB dialect) stating what a query returns, one file per query.

Each ``<query>.sql`` computes the query's result directly from the tables,
registered as views under their names, without sharing code with the Spark
job; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every bundled reference query."""
    folder = resources.files(__name__)
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
