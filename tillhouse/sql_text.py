"""Loads the DuckDB reference SQL that defines expected query results independently of Spark."""

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_find_sql_files())


def load_statement(name: str) -> str:
    """Load ``sql/<name>.sql`` from the query's package and expand its placeholders."""
    return expand_placeholders(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_placeholders(sql: str) -> str:
    """Replace each ``${name}`` in ``sql`` with the named statement as a subquery."""
    return _PLACEHOLDER.sub(lambda match: f"(\n{load_statement(match[1])})", sql)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}
