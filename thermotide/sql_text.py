"""Load the reference SQL implementations of the queries, written in DuckDB's dialect.

Each package keeps these statements in its ``sql`` folder. They are written for clarity, not for
scale, and the tests compare the Spark jobs against them. A ``-- uses: a, b`` line makes other
statements available as CTEs, and ``({name})`` inlines another statement as a subquery so that
its logic can be applied to different rows.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Build the named query with its dependencies as CTEs, over views named after the input tables."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_render_sql(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", _render_sql(name), re.MULTILINE)
    upstream = (
        [cte for dep in match[1].split(", ") for cte in _resolve_dependencies(dep)]
        if match
        else []
    )
    return list(dict.fromkeys([*upstream, name]))


def _render_sql(name: str) -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\(\{([a-z_]+)\}\)", lambda match: f"(\n{_render_sql(match[1])})", template
    )
