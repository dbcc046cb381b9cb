"""DuckDB reference definitions of the queries, assembled from the templates in ``sql/``.

In a template, ``{name}`` refers to the result of ``name.sql``. ``{deliveries}`` is the raw history, and
``{name:other}`` evaluates ``name`` with the result of ``other.sql`` substituted for the raw history.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)(?::([a-z_]+))?\}")


@cache
def sql_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by definition name."""
    return {
        path.stem: path
        for path in sorted(Path(__file__).with_name("sql").glob("*/*.sql"))
    }


def get_definition_steps(name: str) -> dict[str, str]:
    """Return a definition's SQL statements by CTE alias, in dependency order. The last one produces the result."""
    steps: dict[str, str] = {}

    def resolve_step(step: str, history_source: str | None) -> str:
        if step == "deliveries":
            return (
                resolve_step(history_source, None)
                if history_source
                else "raw_deliveries"
            )
        alias = f"{step}_over_{history_source}" if history_source else step
        if alias not in steps:
            template = sql_files()[step].read_text(encoding="utf-8")
            steps[alias] = _INCLUDE_PATTERN.sub(
                lambda match: resolve_step(match[1], match[2] or history_source),
                template,
            )
        return alias

    resolve_step(name, None)
    return steps


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement that reads from views named after the input tables."""
    ctes = ",\n".join(
        f"{alias} as (\n{sql})" for alias, sql in get_definition_steps(name).items()
    )
    return f"with {ctes}\nselect * from {name}"
