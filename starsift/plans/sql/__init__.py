"""Independent reference implementations of the named queries in DuckDB SQL.

The statements expect a view for each table in the data folder. ``$name`` in a file is a placeholder
for the query in ``name.sql`` or ``shared/name.sql``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_sql(name: str) -> str:
    """Load a query's SQL, recursively expanding ``$name`` placeholders into subqueries."""
    path = _SQL_DIR / f"{name}.sql"
    template = (path if path.exists() else _SQL_DIR / "shared" / path.name).read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_sql(match[1])})", template)
