"""Reference SQL for the named queries, one file per query, in DuckDB's dialect.

Each file states what its query returns over the source tables registered as
views under their own names. The test suite runs them with DuckDB and
compares the results with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every query that has reference SQL."""
    folder = resources.files(__name__)
    return {
        f.name[: -len(".sql")]: f.read_text(encoding="utf-8")
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }
