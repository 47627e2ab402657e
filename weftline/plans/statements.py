"""Reference SQL statements used to validate query results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# ``{{name}}`` expands to the common table expressions in ``name.cte.sql``.
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def _expand_includes(sql_path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        (cte_path,) = Path(__file__).parent.rglob(f"{match[1]}.cte.sql")
        return _expand_includes(cte_path).strip()

    return _INCLUDE_PATTERN.sub(resolve_include, sql_path.read_text(encoding="utf-8"))


def get_reference_sql(query: Callable) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, if any, over views named after the tables."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_includes(sql_path) if sql_path.exists() else None
