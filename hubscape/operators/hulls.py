"""Convex hulls of grouped points."""

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubscape.operators.geometry import POINT, TASK_POINTS, hull_corners
from hubscape.operators.groups import (
    dispatch_by_group_size,
    has_oversized_group,
    lookup_join,
)
from hubscape.operators.tiles import quadtree_tiles
from hubscape.session import checkpoint, checkpoint_as_table, release_checkpoints

MAX_CORNERS = 2**20


def compute_group_hulls(
    points: DataFrame,
    by: Sequence[str],
    id_column: str,
    aggregates: Sequence[Column],
    capacity: int = TASK_POINTS,
    list_flat: bool = True,
    bounded: bool = False,
) -> DataFrame:
    """Compute ``aggregates`` and the convex ``hull``, a list of (lat, lon), for each group of checkpointed points.

    Vertices are ordered counter-clockwise from the lexicographically smallest point. With ``list_flat``, a
    degenerate (zero-area) hull lists every member's point in id order instead, so the row grows with the group;
    otherwise it lists only the endpoints. Set ``bounded`` to skip the size check when all groups are known to
    have at most ``capacity`` rows.
    """
    min_vertices = 3 if list_flat else 1
    members = F.sort_array(
        F.collect_list(F.struct(id_column, F.struct(*POINT).alias("point")))
    )["point"]

    def compute_local(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*by)
            .agg(*aggregates, members.alias("members"))
            .withColumn("corners", _compute_hull(F.col("members")))
            .withColumn(
                "hull", F.expr(f"if(size(corners) >= {min_vertices}, corners, members)")
            )
            .drop("members", "corners")
        )

    def compute_distributed(df: DataFrame) -> DataFrame:
        sites = _prune_hull_candidates(
            checkpoint(df.select(*by, *POINT).distinct()), by, capacity
        )
        hulls = checkpoint(
            sites.groupBy(*by).agg(
                _compute_hull(F.collect_list(F.struct(*POINT))).alias("hull")
            )
        )
        has_area = F.size("hull") >= min_vertices
        degenerate_groups = lookup_join(
            df, hulls.filter(~has_area).select(*by), by, "left_semi"
        )
        hulls = hulls.filter(has_area).unionByName(
            degenerate_groups.groupBy(*by).agg(members.alias("hull"))
        )
        return df.groupBy(*by).agg(*aggregates).join(hulls, list(by))

    return (
        compute_local(points)
        if bounded
        else dispatch_by_group_size(
            points, by, capacity, compute_local, compute_distributed
        )
    )


def _prune_hull_candidates(
    sites: DataFrame, by: Sequence[str], capacity: int
) -> DataFrame:
    """Reduce each group to the hull vertices of its tiles, which preserves the group's hull.

    Repeats while a group exceeds ``capacity`` and each pass at least halves the row count. Once pruning stalls,
    most remaining points are true vertices. They are collected into one output row, so their number is limited.
    """
    previous_count = math.inf
    site_count = sites.count()
    while site_count <= previous_count / 2 and has_oversized_group(sites, by, capacity):
        tiles = quadtree_tiles(sites, by, capacity).groupBy(*by, "tile")
        tile_hulls = tiles.agg(
            _compute_hull(F.collect_list(F.struct(*POINT))).alias("corners")
        )
        previous_sites = sites
        sites = checkpoint_as_table(tile_hulls.select(*by, F.inline("corners")))
        previous_count = site_count
        site_count = sites.count()
        release_checkpoints(previous_sites)
    if site_count > MAX_CORNERS and has_oversized_group(sites, by, MAX_CORNERS):
        raise ValueError(f"an outline may have about {MAX_CORNERS} corners at most")
    return sites


def _compute_hull(points: Column) -> Column:
    def find_vertices(point_lists: pa.Array) -> pa.Array:
        members = point_lists.flatten()
        coordinates = np.column_stack(
            [members.field(name).to_numpy() for name in POINT]
        )
        spans = itertools.pairwise(
            np.cumsum([0, *point_lists.value_lengths().to_pylist()])
        )
        vertex_indices = [
            start + np.array(hull_corners(coordinates[start:end]))
            for start, end in spans
        ]
        offsets = np.cumsum([0, *map(len, vertex_indices)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, members.take(np.concatenate(vertex_indices))
        )

    return F.arrow_udf(find_vertices, "array<struct<lat:double,lon:double>>")(points)
