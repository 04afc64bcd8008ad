"""Joins and grouped operations that keep partitions balanced under key skew."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubscape.session import PARTITIONS_SETTING, checkpoint, checkpoint_as_table

BROADCAST_LIMIT_BYTES = 32 * 2**20
BLOCK_ROWS = 2048
TASK_ROWS = 250_000

# Salt columns added by :func:`split_into_blocks` to identify each block pair within a key.
BLOCK_PAIR = ("left_block", "right_block")

Transform = Callable[[DataFrame], DataFrame]


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a per-key lookup table so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle, and a lookup that was
    just aggregated by the same keys does not. Adding the key hash as a join key forces that shuffle.
    """
    if any(df.schema[key].dataType != lookup.schema[key].dataType for key in keys):
        raise TypeError(
            f"equal values of different types hash differently; cast {list(keys)} to the same types"
        )
    key_hash = F.xxhash64(*keys)
    hashed_lookup = lookup.withColumn("_key_hash", key_hash)
    return (
        df.withColumn("_key_hash", key_hash)
        .join(hashed_lookup, ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def with_group_totals(
    df: DataFrame, by: Sequence[str], bounded: bool = False, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    Uses a window if group sizes are known to be ``bounded``. Otherwise aggregates and joins back, which
    scans ``df`` twice but never shuffles a whole group into one task.
    """
    if bounded:
        return df.withColumns(
            {
                name: expr.over(Window.partitionBy(*by))
                for name, expr in aggregates.items()
            }
        )
    aggregated = df.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup_join(df, aggregated, by)


def top_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per group. Spark also applies limits of up to 1,000 before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(f"_place <= {limit}").drop("_place")
    )


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a checkpointed ``df`` if its measured size is at most ``limit_bytes``."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size_bytes <= limit_bytes else df


def has_oversized_group(df: DataFrame, by: Sequence[str], capacity: int) -> bool:
    """Return whether any group has more than ``capacity`` rows."""
    return not _find_oversized_keys(df, by, capacity).isEmpty()


def dispatch_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    capacity: int,
    transform_small: Transform,
    transform_large: Transform,
) -> DataFrame:
    """Route each group of a checkpointed ``df`` to one of two equivalent transforms, based on its row count.

    ``transform_small`` receives groups of at most ``capacity`` rows and may process each in one task, usually
    with a single shuffle. ``transform_large`` receives the larger groups, if any, and must split them up.
    """
    if not has_oversized_group(df, by, capacity):
        return transform_small(df)
    hot_keys = broadcast_if_small(checkpoint(_find_oversized_keys(df, by, capacity)))
    small, large = (
        lookup_join(df, hot_keys, by, how).select(*df.columns)
        for how in ("left_anti", "left_semi")
    )
    return transform_small(small).unionByName(
        transform_large(checkpoint_as_table(large))
    )


def split_into_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a many-to-many join, and return them with the join keys to use.

    A side with more than ``block_rows`` distinct rows for a key is hashed into blocks of about that size,
    and the other side is replicated for each block. Every left row still matches every right row with the
    same key exactly once, but no task holds more than one block from either side.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    block_counts = tagged_keys.groupBy(*keys).agg(
        F.expr(f"ceil(count_if(is_left) / {block_rows}) as left_blocks"),
        F.expr(f"ceil(count_if(not is_left) / {block_rows}) as right_blocks"),
    )
    hot_keys = checkpoint(block_counts.filter("left_blocks > 1 or right_blocks > 1"))
    if hot_keys.isEmpty():
        return left, right, list(keys)
    hot_keys = broadcast_if_small(hot_keys)

    def add_salt(df: DataFrame, salt_column: str, replica_column: str) -> DataFrame:
        return lookup_join(df, hot_keys, keys, "left").select(
            *df.columns,
            F.pmod(
                F.xxhash64(*df.columns), F.expr(f"greatest({salt_column}s, 1)")
            ).alias(salt_column),
            F.expr(
                f"explode(sequence(0L, greatest({replica_column}s, 1) - 1)) as {replica_column}"
            ),
        )

    return (
        add_salt(left, *BLOCK_PAIR),
        add_salt(right, *reversed(BLOCK_PAIR)),
        [*keys, *BLOCK_PAIR],
    )


def join_in_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Run a salted many-to-many inner join with at most about ``block_rows`` squared matches per key and task."""
    left, right, salted_keys = split_into_blocks(left, right, keys, block_rows)
    return (
        repartition_by_keys(left, salted_keys)
        .join(right, salted_keys)
        .drop(*BLOCK_PAIR)
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks_per_core: int = 1
) -> DataFrame:
    """Repartition by ``keys`` into a fixed number of partitions, at least ``tasks_per_core`` for each core.

    AQE coalesces partitions by byte size, which would put small but compute-heavy groups on a single core.
    """
    spark = df.sparkSession
    configured_partitions = int(spark.conf.get(PARTITIONS_SETTING))
    return df.repartition(
        max(
            configured_partitions,
            tasks_per_core * spark.sparkContext.defaultParallelism,
        ),
        *keys,
    )


def tasks_for(row_count: int, rows_per_task: int = TASK_ROWS) -> int:
    """Return the number of tasks needed to process ``row_count`` rows with at most ``rows_per_task`` each."""
    return max(math.ceil(row_count / rows_per_task), 1)


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    Predicate pushdown inlines a projected expression into every filter, but does not inline generator output.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select(*other_columns(df, list(columns)), F.inline(F.array(values)))


def other_columns(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    """Return the column names of ``df`` that are not in ``excluded``."""
    return [name for name in df.columns if name not in excluded]


def _find_oversized_keys(df: DataFrame, by: Sequence[str], capacity: int) -> DataFrame:
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("_rows"))
        .filter(f"_rows > {capacity}")
        .select(*by)
    )
