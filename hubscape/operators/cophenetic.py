"""Cophenetic correlation: how well a dendrogram's merge heights preserve the pairwise distances of its leaves.

The correlation only needs sums over pairs, so pairs are never materialised as rows. A subtree that fits in one
task is aggregated locally. For larger subtrees, all pairs across a merge share its height, and
:mod:`distance_sums` aggregates their distances with the requested ``summation`` method.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubscape.operators.distance_sums import EXACT, validate_summation, distance_sums
from hubscape.operators.geometry import (
    POINT,
    TASK_POINTS,
    globe,
    row_slices,
    distances_in_space,
)
from hubscape.operators.groups import dispatch_by_group_size, top_rows
from hubscape.operators.tasks import Columns, apply_per_group, to_numpy_matrix
from hubscape.session import checkpoint

COARSE_LEAVES = 1000

# Sufficient statistics for pairwise distance d and merge height h, plus a flag for whether either varies.
_SUMS = ("pairs", "d", "h", "dd", "hh", "dh")
_SCHEMA = ", ".join(f"{name} double" for name in _SUMS) + ", varies boolean"

_CORRELATION_SQL = """
    try_divide(
        sum(pairs) * sum(dh) - sum(d) * sum(h),
        sqrt(greatest((sum(pairs) * sum(dd) - pow(sum(d), 2)) * (sum(pairs) * sum(hh) - pow(sum(h), 2)), 0))
    )
"""


def cophenetic_correlation(
    tree: DataFrame,
    by: Sequence[str],
    capacity: int = TASK_POINTS,
    summation: str = EXACT,
) -> DataFrame:
    """Compute each group's ``cpcc`` from a full ``complete_linkage`` tree, over all point pairs including duplicates.

    The result is null if distance or height is constant.
    """
    validate_summation(summation)
    partial_sums = dispatch_by_group_size(
        tree.select(
            *by, *POINT, "copies", "position", "height_km", "own_size", "joint_size"
        ),
        by,
        capacity,
        lambda small_groups: apply_per_group(small_groups, by, _sum_subtree, _SCHEMA),
        lambda large_groups: _sum_by_merge(large_groups, by, capacity, summation),
    )
    return (
        partial_sums.groupBy(*by)
        .agg(F.expr(f"if(any(varies), {_CORRELATION_SQL}, null) as cpcc"))
        .withColumn("cpcc", F.expr("if(abs(cpcc) > 1, sign(cpcc), cpcc)"))
    )


def coarsen_tree(
    tree: DataFrame, by: Sequence[str], leaves: int = COARSE_LEAVES
) -> DataFrame:
    """Collapse each group's full tree to at most ``leaves`` leaves, each weighted by its subtree's point count.

    Retains the merges with the largest size times squared height. Unlike random sampling, this never drops
    the few outliers that can dominate a correlation. Smaller trees are returned unchanged.
    """
    collapse_cost = F.expr("joint_size * height_km * height_km")
    top_merges = top_rows(
        tree,
        by,
        [collapse_cost.desc_nulls_first(), F.desc("joint_size"), "site"],
        leaves,
    )
    end_position = F.max(F.expr("position + own_size")).over(Window.partitionBy(*by))
    next_position = F.lead("position").over(Window.partitionBy(*by).orderBy("position"))
    return top_merges.withColumn(
        "copies", F.coalesce(next_position, end_position) - F.col("position")
    )


def _sum_by_merge(
    tree: DataFrame, by: Sequence[str], capacity: int, summation: str
) -> DataFrame:
    """Compute partial sums for each merge of more than ``capacity`` points and for the subtrees below them."""
    sides = checkpoint(_assign_merge_sides(tree, by, capacity))
    merge_keys = [*by, "merge"]
    probes = sides.filter("side = merge").selectExpr(
        *merge_keys, "position as probe", *POINT, "copies", "merge_km"
    )
    members = sides.filter("side != merge").withColumnRenamed("copies", "weight")
    merge_sums = (
        distance_sums(probes, members, merge_keys, globe, summation)
        .selectExpr(
            *by,
            "merge_km",
            "copies * mass as pairs",
            "copies * total as d",
            "copies * squares as dd",
        )
        .selectExpr(
            "*",
            "pairs * merge_km as h",
            "h * merge_km as hh",
            "d * merge_km as dh",
            "true as varies",
        )
        .drop("merge_km")
    )
    leaves = sides.groupBy(*by, "position", *POINT, "copies", "height_km").agg(
        F.max("side").alias("subtree")
    )
    return (
        apply_per_group(leaves, [*by, "subtree"], _sum_subtree, _SCHEMA)
        .drop("subtree")
        .unionByName(merge_sums)
    )


def _assign_merge_sides(tree: DataFrame, by: Sequence[str], capacity: int) -> DataFrame:
    """Join each leaf to every oversized ancestor ``merge`` and the ``side`` of that merge containing it.

    A side is a position range identified by its start; a merge is identified by the start of its second side.
    Positions are bucketed so that the range join runs as an equi-join.
    """
    ranges_sql = (
        "map(position + own_size - joint_size, position, position, position + own_size)"
    )
    sides = (
        tree.filter(f"joint_size > {capacity}")
        .selectExpr(
            *by,
            "position as merge",
            "height_km as merge_km",
            f"explode({ranges_sql}) as (side, side_end)",
        )
        .selectExpr(
            "*",
            f"explode(sequence(side div {capacity}, (side_end - 1) div {capacity})) as stretch",
        )
    )
    return (
        tree.withColumn("stretch", F.expr(f"position div {capacity}"))
        .join(sides, [*by, "stretch"])
        .filter("position >= side and position < side_end")
        .select(
            *by, "merge", "merge_km", "side", "position", *POINT, "copies", "height_km"
        )
    )


def _sum_subtree(leaves: pa.Table) -> Columns:
    sums, minima, maxima = np.zeros(len(_SUMS)), np.full(2, np.inf), np.zeros(2)
    for weight, d, h in _iter_pair_batches(leaves.sort_by("position")):
        weighted_d, weighted_h = weight * d, weight * h
        sums += [
            weight.sum(),
            weighted_d.sum(),
            weighted_h.sum(),
            weighted_d @ d,
            weighted_h @ h,
            weighted_d @ h,
        ]
        minima = np.minimum(minima, [d.min(), h.min()])
        maxima = np.maximum(maxima, [d.max(), h.max()])
    return {
        **{name: [value] for name, value in zip(_SUMS, sums)},
        "varies": [(minima < maxima).all()],
    }


def _iter_pair_batches(leaves: pa.Table) -> Iterator[tuple]:
    """Yield batches of (weights, distances, merge heights) for leaf pairs.

    With leaves in tree order, a pair's merge height is the maximum height between the two leaves.
    """
    points, (copies, height) = (
        globe(to_numpy_matrix(leaves, POINT)),
        to_numpy_matrix(leaves, ["copies", "height_km"]).T,
    )
    if copies.max() > 1:
        yield (copies * (copies - 1) / 2).sum(keepdims=True), np.zeros(1), np.zeros(1)
    for row_slice in row_slices(len(points) - 1, len(points)):
        col_slice = slice(row_slice.start + 1, None)
        distance = distances_in_space(points[row_slice], points[col_slice], globe)
        is_pair = ~np.tri(*distance.shape, -1, bool)
        merge_height = np.maximum.accumulate(height[col_slice] * is_pair, axis=1)
        yield np.outer(copies[row_slice], copies[col_slice])[is_pair], distance[
            is_pair
        ], merge_height[is_pair]
