"""Independent reference SQL for validating job results with DuckDB.

Each package keeps its statements in a ``crosscheck`` folder next to the jobs. They favour clarity
and correctness over performance. ``{{name}}`` references the result of another statement.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_STATEMENT_REF_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def statement_files() -> dict[str, Path]:
    return {
        path.stem: path for path in Path(__file__).parent.glob("*/crosscheck/*.sql")
    }


def crosscheck_sql(name: str) -> str:
    """Return the expanded SQL for ``name``. It reads views named after the data folder's tables."""
    return expand_statement_refs(statement_files()[name].read_text(encoding="utf-8"))


def expand_statement_refs(sql: str) -> str:
    """Replace each ``{{name}}`` reference in ``sql`` with that statement as a subquery."""
    return _STATEMENT_REF_PATTERN.sub(
        lambda match: f"(\n{crosscheck_sql(match[1])})", sql
    )
