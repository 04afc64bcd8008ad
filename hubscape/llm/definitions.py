"""Reference SQL queries (DuckDB dialect) used to independently validate the corpus jobs on small tables."""

from importlib import resources


def get_sql_definition(name: str) -> str:
    """Load the query for ``name`` from this package's ``sql`` directory."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
