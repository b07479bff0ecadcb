"""DuckDB SQL equivalents of the queries, used as an independent reference for their expected results.

A query's SQL is in ``sql/<function name>.sql`` next to its module. It reads the input tables as
views of the same name, and may use the common table expressions in ``common.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_COMMON_SQL_PATH = Path(__file__).with_name("common.sql")


def equivalent_sql(query: Callable) -> str | None:
    """Return a self-contained SQL statement equivalent to the query, or None if it has no SQL file."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    return f"{_COMMON_SQL_PATH.read_text()}SELECT * FROM (\n{path.read_text()})"
