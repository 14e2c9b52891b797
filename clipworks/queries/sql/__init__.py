"""Independent DuckDB SQL implementations of the queries, over views named after the collection's tables.

A statement can also reference the CTEs defined in ``shared/`` by file name.
"""

from __future__ import annotations

import re
from importlib import resources
from importlib.resources.abc import Traversable


def _read_sql_files(sql_dir: Traversable) -> dict[str, str]:
    sql_files = (file for file in sql_dir.iterdir() if file.name.endswith(".sql"))
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), file.read_text(encoding="utf-8"))
            for file in sql_files
        )
    )


def load_statements() -> dict[str, str]:
    """Return the SQL statements keyed by query name, each prefixed with the shared CTEs it references."""
    sql_dir = resources.files(__name__)
    shared_ctes = _read_sql_files(sql_dir / "shared")

    def prepend_ctes(sql: str) -> str:
        referenced_ctes = [
            f"{name} AS (\n{body})"
            for name, body in shared_ctes.items()
            if re.search(rf"\b{name}\b", sql)
        ]
        return (
            f"WITH {', '.join(referenced_ctes)}\nSELECT * FROM (\n{sql})"
            if referenced_ctes
            else sql
        )

    return {name: prepend_ctes(sql) for name, sql in _read_sql_files(sql_dir).items()}
