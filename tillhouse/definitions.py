"""Reference queries for the jobs, written in DuckDB SQL over the raw tables and assuming UTC.

The query for job ``PACKAGE.MODULE.NAME`` is in ``PACKAGE/sql/NAME.sql``. It defines the expected
output regardless of performance, and the tests compare the Spark job against it. A
``-- uses: a, b`` directive includes the named shared views from the top-level ``sql`` directory,
and a ``-- loaded by: TIME`` directive filters out staging rows loaded after that time.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

from tillhouse.schemas import ENTITIES, LOADED_AT


def has_sql(job: Callable) -> bool:
    """Check whether a job has a reference query. Estimates and fitted models do not."""
    return _get_sql_file(job).is_file()


def load_job_sql(job: Callable) -> str:
    """Load a job's reference query as one self-contained statement."""
    return prepend_shared_views(_get_sql_file(job).read_text())


def prepend_shared_views(statement: str) -> str:
    """Prepend a statement's shared views and load-time filters as CTEs."""
    staging_views = {
        entity.staging_table: f"FROM {entity.staging_table} WHERE {LOADED_AT} <= '{cutoff}'"
        for cutoff in re.findall(r"^-- loaded by: (.+)$", statement, re.MULTILINE)
        for entity in ENTITIES
    }
    views = staging_views | _resolve_view_dependencies(statement)
    ctes = [f"{name} AS (\n{view_sql})" for name, view_sql in views.items()]
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n)"


def _get_sql_file(job: Callable) -> Traversable:
    return files(job.__module__) / "sql" / f"{job.__name__}.sql"


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    views: dict[str, str] = {}
    for line in re.findall(r"^\s*-- uses: (.+)$", statement, re.MULTILINE):
        for name in line.split(", "):
            view_sql = (files(__package__) / "sql" / f"{name}.sql").read_text()
            views |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return views
