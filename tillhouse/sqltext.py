"""Reference SQL for validating query results on another engine.

Each package keeps its statements in its ``sql`` folder, in DuckDB's dialect, over views named after
the source tables. They favor clarity over performance. A ``{name}`` placeholder references the
statement with that name.
"""

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def statement(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    return expand_subqueries(SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``{name}`` placeholder in ``sql`` with that statement as a subquery."""
    return re.sub(r"\{(\w+)\}", lambda match: f"({statement(match[1])})", sql)
