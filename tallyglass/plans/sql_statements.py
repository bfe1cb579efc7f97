"""Reference DuckDB SQL used to independently validate query results.

Each statement is a ``.sql`` file stored alongside its query's code and reads the source tables by
name. A ``${name}`` placeholder expands to the named statement as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {
    file.stem: file for file in sorted(Path(__file__).parents[1].rglob("sql/*.sql"))
}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return name in _SQL_FILES


def load_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding placeholders into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)
