"""Reference SQL definitions of the job results.

Each package has a ``sql`` folder with one DuckDB query per result. The queries read the input
tables and are not optimized for scale. The tests validate the Spark jobs against them.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether the named result has a SQL definition."""
    return name in _FILES


def load_sql_definition(name: str) -> str:
    """Load a result's query, recursively inlining each ``{{other}}`` reference as a subquery."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
