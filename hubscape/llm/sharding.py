"""Partition documents into size-balanced shards with similar metadata, using the leaves of a k-d tree.

Each node is split along its widest dimension at the weighted median or, for an odd number of leaves, at the
weighted quantile proportional to each side's leaf count. All nodes of a level are split together. Split points are
exact and are found by iteratively refining histograms over all rows, without shuffling the rows themselves.
"""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from hubscape.llm.corpus import KEY, to_keyed_rows, to_distinct_keyed_rows, unpack_rows
from hubscape.llm.execution import create_broadcast_dataframe, materialize, with_offsets
from hubscape.operators.groups import lookup_join
from hubscape.operators.tasks import to_numpy_arrays
from hubscape.session import release_checkpoints

ROW_OVERHEAD_BYTES = 16

# The sort key along a dimension packs the coordinate, a group hash and a row hash into one integer.
_COORDINATE_BITS = 22
_GROUP_BITS = 20
_ROW_BITS = 20
_BINS_PER_PASS, _LEAST_BINS = 2**15, 16
_LIGHT_GROUP_SHARE = 0.05


class _SplitSearch(NamedTuple):
    """The position range containing a node's split point, and how many of its bytes belong below the split."""

    shard: int
    axis: int
    low: int
    high: int
    wanted: float


def document_bytes(text: Column) -> Column:
    """Return a document's size in bytes, including the per-row overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def assign_shards(
    metadata: DataFrame,
    dimensions: Sequence[str],
    size_col: str,
    shards: int | None = None,
    target_bytes: int | None = None,
    group: str | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a shuffled, contiguous, zero-based index in the shard) to each document's row.

    Pass either the number of ``shards`` or ``target_bytes`` per shard. Numeric and temporal ``dimensions`` are
    min-max scaled; other types are treated as categorical and hashed. Nulls and non-finite numbers sort last. Rows
    with the same ``group`` value map to the same point. To keep shards balanced, a group can be split, but only if
    it is larger than both the largest row and 5% of a shard.

    Ties are broken by row hash, so the result is deterministic and identical rows share a shard. A null in
    ``size_col`` counts as 0. Shards may be empty if there are too few rows. Input columns are preserved, except
    that existing ``shard`` and ``slot`` columns are overwritten.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give some dimensions, and either a positive number of shards or of target_bytes"
        )
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    rows = materialize(
        metadata.select(
            F.struct("*").alias("row"),
            row_hash.alias("row_hash"),
            (F.xxhash64(group) if group else row_hash).alias("group_hash"),
            F.coalesce(F.col(size_col).cast("long"), F.lit(0)).alias("weight"),
            F.array(
                *(
                    _to_coordinate(F.col(name), metadata.schema[name].dataType)
                    for name in dimensions
                )
            ).alias("values"),
        )
    )
    axes = range(len(dimensions))
    stats = rows.agg(
        *_extent_aggregates("values", axes), F.max("weight").alias("heaviest")
    ).first()
    total_bytes = stats.weight or 0
    shards = shards or max(ceil(total_bytes / target_bytes), 1)
    points = _assign_points(
        rows, stats, max(stats.heaviest or 0, _LIGHT_GROUP_SHARE * total_bytes / shards)
    )

    # A node's id is the index of its first leaf, so each row's final node id is its shard id.
    assigned, leaf_counts = materialize(points.withColumn("shard", F.lit(0))), {
        0: shards
    }
    release_checkpoints(rows)
    while leaf_counts := {
        node: count for node, count in leaf_counts.items() if count > 1
    }:
        searches = [
            _start_search(node, leaf_counts[node.shard])
            for node in assigned.groupBy("shard")
            .agg(*_extent_aggregates("point", axes))
            .collect()
            if node.shard in leaf_counts
        ]
        split_points = _find_weighted_splits(assigned, searches)
        splits = [
            (node, axis, split_points[node], node + leaf_counts[node] // 2)
            for node, axis, *_ in searches
        ]
        splits_df = create_broadcast_dataframe(
            metadata.sparkSession, splits, "shard int, axis int, cut bigint, upper int"
        )
        child_shard = F.when(_axis_position() > F.col("cut"), F.col("upper")).otherwise(
            F.col("shard")
        )
        assigned = assigned.join(splits_df, "shard", "left").select(
            *points.columns, child_shard.alias("shard")
        )
        leaf_counts = {
            child: count
            for node, _, _, upper in splits
            for child, count in (
                (node, upper - node),
                (upper, node + leaf_counts[node] - upper),
            )
        }
    with_slots = with_offsets(
        assigned, "shard", F.col("row_hash"), ["tie"], F.lit(1), "slot"
    )
    return unpack_rows(with_slots, shard=F.col("shard"), slot=F.col("slot"))


def write_shards(
    docs: DataFrame, path: str, dimensions: Sequence[str], target_bytes: int = 2**30
) -> None:
    """Write documents to a new directory at ``path``, one Parquet file per shard, sorted by ``slot``."""
    text = F.col("row.text")
    axis_cols = [f"axis_{axis}" for axis in range(len(dimensions))]
    metadata = to_keyed_rows(docs).select(
        *KEY,
        document_bytes(text).alias("size"),
        F.xxhash64(text).alias("text_hash"),
        *(
            F.col("row")[dimension].alias(name)
            for dimension, name in zip(dimensions, axis_cols)
        ),
    )
    assignments = assign_shards(
        metadata, axis_cols, "size", target_bytes=target_bytes, group="text_hash"
    )
    sharded = unpack_rows(
        to_distinct_keyed_rows(docs).join(assignments, list(KEY)),
        shard=F.col("shard"),
        slot=F.col("slot"),
    )
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def _to_coordinate(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return column.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return F.when(
            F.abs(column.cast("double")) < float("inf"), column.cast("double")
        )
    return F.when(column.isNotNull(), F.xxhash64(column).cast("double"))


def _extent_aggregates(coordinates_col: str, axes: range) -> list[Column]:
    agg_funcs = {"lows": F.min, "highs": F.max}
    bounds = [
        F.array(*(agg(F.col(coordinates_col)[axis]) for axis in axes)).alias(name)
        for name, agg in agg_funcs.items()
    ]
    return [F.sum("weight").alias("weight"), *bounds]


def _assign_points(rows: DataFrame, stats, max_unsplit_bytes: float) -> DataFrame:
    """Assign each row its group's minimum quantized ``point``, plus a ``tie`` column for tie-breaking."""
    max_coord = 2**_COORDINATE_BITS - 1
    coordinates = [
        (
            F.coalesce(
                F.floor(
                    (F.col("values")[axis] - low)
                    / ((high - low) or 1.0)
                    * (max_coord - 1)
                ),
                F.lit(max_coord),
            )
            if low is not None
            else F.lit(max_coord).cast("long")
        )
        for axis, (low, high) in enumerate(zip(stats.lows, stats.highs))
    ]
    groups = rows.groupBy("group_hash").agg(
        F.min(F.array(*coordinates)).alias("point"), F.sum("weight").alias("bytes")
    )
    secondary_hash = F.when(
        F.col("bytes") > max_unsplit_bytes, F.col("row_hash")
    ).otherwise(F.xxhash64("group_hash"))
    tiebreaker = F.pmod(
        "group_hash", F.lit(2**_GROUP_BITS)
    ) * 2**_ROW_BITS + F.pmod(secondary_hash, F.lit(2**_ROW_BITS))
    return lookup_join(rows, groups, ["group_hash"]).select(
        "row", "row_hash", "weight", "point", tiebreaker.alias("tie")
    )


def _axis_position() -> Column:
    return F.shiftleft(F.col("point")[F.col("axis")], _GROUP_BITS + _ROW_BITS) + F.col(
        "tie"
    )


def _start_search(node, num_leaves: int) -> _SplitSearch:
    axis = int(np.subtract(node.highs, node.lows).argmax())
    tie_bits = _GROUP_BITS + _ROW_BITS
    low = node.lows[axis] << tie_bits
    high = ((node.highs[axis] + 1) << tie_bits) - 1
    return _SplitSearch(
        node.shard, axis, low, high, node.weight * (num_leaves // 2) / num_leaves
    )


def _find_weighted_splits(
    assigned: DataFrame, searches: list[_SplitSearch]
) -> dict[int, int]:
    """Return the last position in each node's lower child. Each pass collects a bounded histogram, never rows."""
    split_points = {}
    while searches:
        schema = "shard int, axis int, low bigint, high bigint, wanted double"
        num_bins = max(_BINS_PER_PASS // len(searches), _LEAST_BINS)
        histogram = (
            assigned.join(
                create_broadcast_dataframe(assigned.sparkSession, searches, schema),
                "shard",
            )
            .withColumn("position", _axis_position())
            .filter("position between low and high")
            .groupBy(
                "shard",
                F.expr(
                    f"(position - low) div ((high - low) div {num_bins} + 1) as bin"
                ),
            )
            .agg(
                F.sum("weight").alias("weight"),
                F.min("position").alias("low"),
                F.max("position").alias("high"),
            )
            .toArrow()
            .sort_by([("shard", "ascending"), ("bin", "ascending")])
        )
        nodes, weights, lows, highs = to_numpy_arrays(
            histogram, "shard", "weight", "low", "high"
        )
        next_searches = []
        for search in searches:
            start, end = np.searchsorted(nodes, [search.shard, search.shard + 1])
            split_bin = min(
                start + np.searchsorted(np.cumsum(weights[start:end]), search.wanted),
                end - 1,
            )
            low = int(lows[split_bin])
            high = int(highs[split_bin])
            remaining_bytes = search.wanted - int(weights[start:split_bin].sum())
            if low < high:
                next_searches.append(
                    search._replace(low=low, high=high, wanted=remaining_bytes)
                )
            else:
                split_points[search.shard] = (
                    low if 2 * remaining_bytes >= weights[split_bin] else low - 1
                )
        searches = next_searches
    return split_points
