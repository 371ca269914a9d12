"""DuckDB reference queries that define each job's expected output for the tests.

The queries are stored in the ``sql`` directory next to the jobs and read the input tables as
views. A ``{{name}}`` placeholder includes the contents of ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    return name in _SQL_FILES


def load_spec(name: str) -> str:
    """Return the named query with all includes expanded recursively."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_spec(match[1]), sql)
