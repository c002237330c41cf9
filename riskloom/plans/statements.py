"""Load the DuckDB SQL statements stored alongside the job modules."""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_statements() -> dict[str, str]:
    subdirs = [entry for entry in files(__package__).iterdir() if entry.is_dir()]
    sql_files = (
        entry
        for subdir in subdirs
        for entry in subdir.iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def has_statement(name: str) -> bool:
    return name in _load_statements()


def render_statement(name: str) -> str:
    """Return the SQL in ``<name>.sql``, recursively expanding each ``{{other}}`` into a parenthesized subquery."""
    return _INCLUDE.sub(
        lambda match: f"(\n{render_statement(match[1])})", _load_statements()[name]
    )
