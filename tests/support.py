"""Test helpers for building input tables and comparing results."""

import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hubscape.definitions import get_sql_definition
from hubscape.sources.tables import SCHEMAS

_AGE_MEASURES = ", ".join(
    f"{sex}_{age}_cnt double" for sex in "mf" for age in (10, 30, 50, 70)
)
TABLE_SCHEMAS = {
    **SCHEMAS,
    "footfall_archive": f"file_year int, etl_ymd int, cty_nm string, time_cd int, {_AGE_MEASURES}, etc_cnt double",
    "footfall_latest": f"etl_ymd string, time_cd int, cty_nm string, cnt_foreign double, {_AGE_MEASURES}",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, table: str, rows) -> None:
    """Write tuples to a Parquet file using the schema of ``table``; omitted trailing fields are null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, TABLE_SCHEMAS[table].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all input tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, ()))
    return str(folder)


def records(rows) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries."""
    return rows.toArrow().to_pylist()


def query_sql_table(data_dir: str, name: str) -> pa.Table:
    """Run the SQL definition of ``name`` in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(get_sql_definition(name)).to_arrow_table()


def query_sql_records(data_dir: str, name: str) -> list[dict]:
    return query_sql_table(data_dir, name).to_pylist()


def group_rows(rows, *keys) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[key] for key in keys), []).append(row)
    return groups


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats with an absolute or relative ``tolerance``."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: dict):
    values = [value for _, value in sorted(row.items())]
    return (
        [repr(value) for value in values if not isinstance(value, (float, list))],
        [float(f"{value:.6g}") for value in values if isinstance(value, float)],
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[key], expected[key], tolerance) for key in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


@contextmanager
def started_ahead(request, run):
    """Submit ``run(name)`` for the module's selected tests and yield the futures keyed by name.

    Small jobs spend most of their time waiting, so several run concurrently.
    """
    items = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    names = dict.fromkeys(item.callspec.params["name"] for item in items)
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(run, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def failing_on_call(owner, name: str, number: int):
    """Simulate a crash on call ``number`` (1-based) of ``owner.name`` and assert that the block fails with it."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == number:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, name, fail_on_nth_call)
        yield
