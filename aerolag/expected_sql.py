"""DuckDB reference SQL for validating query results.

Each statement is a ``.sql`` file next to its query's module. A ``{{ name }}`` placeholder expands
to the named statement as a subquery.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def expected_sql(name: str) -> str:
    """Load the statement called ``name`` with all placeholders expanded."""
    path = next(Path(__file__).parent.rglob(f"{name}.sql"), None)
    if path is None:
        raise LookupError(f"there is no statement named {name!r}")
    return expand_sql(path.read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Replace each ``{{ name }}`` placeholder with the named statement as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{expected_sql(match[1])})", statement
    )
