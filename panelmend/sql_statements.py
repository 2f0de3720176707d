"""Reference implementations of the jobs in DuckDB SQL, not tuned for scale. Tests compare job output against them.

The statements live in `sql` folders next to the jobs. A `{{name}}` placeholder inlines `name.sql` as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)}}")


def load_statement(name: str) -> str:
    """Return the named statement with its includes expanded. It expects views named after the input tables."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(match[1])})",
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
