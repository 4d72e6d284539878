"""DuckDB reference SQL for the corpus queries, run against views named after the tables."""

from importlib.resources import files


def load_sql(name: str) -> str:
    """Read ``<name>.sql`` from this package."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
