"""Reference implementations of the jobs in plain DuckDB SQL, used to validate their results.

Each job's query is in ``sql/<job>.sql`` next to its code. It reads the source tables by name and can
also reference the views in ``sources/sql``, which are prepended as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_JOB_FOLDERS = ("plans/sql", "plans/steps/sql", "streaming/sql")


def load_statements() -> dict[str, str]:
    """Map each job name to a SQL statement that depends only on the source tables."""
    return {
        name: prepend_views(sql)
        for folder in _JOB_FOLDERS
        for name, sql in _read_sql_files(folder).items()
    }


def prepend_views(statement: str) -> str:
    """Prepend the shared views that the statement references as CTEs, in dependency order."""
    views, ctes = _read_sql_files("sources/sql"), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if name in views and name not in ctes:
                collect_dependencies(views[name])
                ctes[name] = f"{name} AS (\n{views[name]})"

    collect_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"


def _read_sql_files(folder: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted((_PACKAGE / folder).glob("*.sql"))
    }
