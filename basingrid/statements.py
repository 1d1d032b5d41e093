"""Reference implementations of the jobs in plain DuckDB SQL.

The queries live in the ``sql`` folders next to the jobs, one file per job. They favor clarity over
speed, and the tests compare each job's output with its reference query. A header line such as
``-- uses: cells, level_models`` declares the shared views that a query depends on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

_PACKAGE = Path(__file__).parent
_VIEWS_DIR = _PACKAGE / "plans" / "sql" / "shared"


def _files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE.glob("*/sql/*.sql"))}


def _resolve_view_dependencies(sql: str) -> Iterator[tuple[str, str]]:
    """Yield the name and SQL of each view that a query depends on, in dependency order."""
    for view_names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in view_names.split(", "):
            view_sql = (_VIEWS_DIR / f"{name}.sql").read_text()
            yield from _resolve_view_dependencies(view_sql)
            yield name, view_sql


def list_sql_jobs() -> list[str]:
    """List the names of the jobs that have a reference query."""
    return list(_files())


def build_job_sql(job_name: str) -> str:
    """Build a job's reference query over the input tables, inlining its views as CTEs."""
    sql = _files()[job_name].read_text()
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in dict(_resolve_view_dependencies(sql)).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql
