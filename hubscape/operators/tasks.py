"""Helpers for applying NumPy functions to groups. Callers must bound the group size."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubscape.operators.groups import BLOCK_PAIR, split_into_blocks, repartition_by_keys

# Return type of an applied function: equal-length arrays keyed by column name. Masked NumPy values become nulls.
Columns = Mapping[str, Any]


def apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
    waves: int = 1,
) -> DataFrame:
    """Apply ``func`` to each group, returning the grouping keys followed by the columns in ``schema``."""
    output_schema, build_result = _result_builder(df, keys, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return build_result(group, func(group))

    return (
        repartition_by_keys(df, keys, waves)
        .groupBy(*keys)
        .applyInArrow(process_group, output_schema)
    )


def apply_per_cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    waves: int = 1,
) -> DataFrame:
    """Cogroup ``left`` and ``right`` and apply ``func`` to the rows of each key present on both sides."""
    output_schema, build_result = _result_builder(left, keys, schema)

    def process_cogroup(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        return build_result(
            left_rows,
            func(left_rows, right_rows) if len(left_rows) and len(right_rows) else {},
        )

    def group_by_keys(df: DataFrame):
        # toDF assigns new column IDs, avoiding ambiguity when both sides derive from the same DataFrame.
        return repartition_by_keys(df.toDF(*df.columns), keys, waves).groupBy(*keys)

    return (
        group_by_keys(left)
        .cogroup(group_by_keys(right))
        .applyInArrow(process_cogroup, output_schema)
    )


def apply_in_blocks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Like :func:`apply_per_cogroup`, but for groups of any size: apply ``func`` to every left/right block pair."""
    return apply_per_cogroup(
        *split_into_blocks(left, right, keys, block_rows), func, schema
    ).drop(*BLOCK_PAIR)


def apply_to_lists(
    df: DataFrame,
    keys: Sequence[str],
    array_columns: Sequence[str],
    func: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each row, passing each struct array in ``array_columns`` as a table. Does not shuffle."""
    output_schema, build_result = _result_builder(df, keys, schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            tables = (
                pa.Table.from_struct_array(row[name][0].values)
                for name in array_columns
            )
            yield from build_result(row, func(*tables)).to_batches()

    return df.select(*keys, *array_columns).mapInArrow(process_batches, output_schema)


def to_numpy_arrays(table: pa.Table, *columns: str) -> list[np.ndarray]:
    """Return the given columns as NumPy arrays."""
    return [table[name].to_numpy() for name in columns]


def to_numpy_matrix(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Stack the given columns into a float64 matrix."""
    return np.column_stack(to_numpy_arrays(table, *columns)).astype(
        np.float64, copy=False
    )


def passthrough_columns(
    table: pa.Table, columns: Sequence[str], indices: np.ndarray | None = None
) -> Columns:
    """Return the given columns unchanged, optionally selecting only the rows at ``indices``."""
    table = table.select(columns)
    return dict(
        zip(columns, (table if indices is None else table.take(indices)).columns)
    )


def schema_of(df: DataFrame, columns: Sequence[str]) -> str:
    """Return the DDL schema of the given columns, e.g. to declare passthrough columns in an output schema."""
    types = dict(df.dtypes)
    return ", ".join(f"{name} {types[name]}" for name in columns)


def _result_builder(df: DataFrame, keys: Sequence[str], schema: str):
    output_schema = StructType.fromDDL(f"{schema_of(df, keys)}, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def build_result(group: pa.Table, columns: Columns) -> pa.Table:
        num_rows = len(next(iter(columns.values()), ()))
        if not num_rows:
            return arrow_schema.empty_table()
        return pa.table(
            {**{key: pa.repeat(group[key][0], num_rows) for key in keys}, **columns},
            arrow_schema,
        )

    return output_schema, build_result
