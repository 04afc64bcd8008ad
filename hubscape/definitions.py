"""Reference SQL queries (DuckDB dialect) used to independently validate the Spark jobs.

Each file in a job package's ``sql`` directory selects from the input tables and can reference other files by name.
The queries are meant to be easy to verify on small datasets, not to scale.
"""

import re
from functools import cache
from importlib import resources

from hubscape.catalog import JOB_PACKAGES


@cache
def _load_sql_statements() -> dict[str, str]:
    files = [
        file
        for package in JOB_PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def list_sql_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_load_sql_statements())


def get_sql_definition(name: str) -> str:
    """Build a self-contained query for ``name`` over the input tables, with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} as (\n{_load_sql_statements()[cte]})"
        for cte in dict.fromkeys(_resolve_build_order(name))
    )
    return f"with {ctes}\nselect * from {name}"


def _resolve_build_order(name: str) -> list[str]:
    sources = re.findall(r"\b(?:from|join) (\w+)", _load_sql_statements()[name])
    return [
        *(
            cte
            for source in sources
            if source in _load_sql_statements()
            for cte in _resolve_build_order(source)
        ),
        name,
    ]
