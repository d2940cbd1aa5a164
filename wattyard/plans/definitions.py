"""Reference SQL for the named queries, to run in DuckDB with the input tables registered as views."""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_sql_definition(query: Callable) -> str | None:
    """Return a query's self-contained SQL statement, or ``None`` if its result is an estimate or model output."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = (resources.files(__package__) / "shared_terms.sql").read_text()
    return f"{shared_sql}\nSELECT * FROM (\n{sql_file.read_text()}\n)"
