"""Exact nearest and farthest neighbour joins, with no distance limit and no cross join of a whole group.

Groups with few targets are searched directly. Larger groups are partitioned into tiles, each summarised by a
bounding ball centred on one of its targets. A recursive search over those balls finds the few tiles that can
contain a probe's match, and the probe is routed only to those tiles.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubscape.functions.geo import great_circle_km
from hubscape.operators.geometry import (
    POINT,
    TASK_POINTS,
    Space,
    flat,
    globe,
    row_slices,
    euclidean_distances,
)
from hubscape.operators.groups import (
    dispatch_by_group_size,
    has_oversized_group,
    other_columns,
    top_rows,
)
from hubscape.operators.tasks import (
    Columns,
    apply_in_blocks,
    apply_per_group,
    to_numpy_arrays,
    passthrough_columns,
    to_numpy_matrix,
    schema_of,
)
from hubscape.operators.tiles import distinct_sites, quadtree_tiles
from hubscape.session import checkpoint

_TARGET_POINT = ("target_lat", "target_lon")
_CANDIDATE_SCHEMA = (
    "target bigint, target_lat double, target_lon double, at_best double, bound double"
)

# Targets within this tolerance of the best remain candidates, so the caller can break ties on exact distance.
_TIE_TOLERANCE = 1e-10


def find_candidate_targets(
    probes: DataFrame,
    targets: DataFrame,
    by: Sequence[str],
    space: Space,
    rank: int = 1,
    farthest: bool = False,
    capacity: int = TASK_POINTS,
) -> DataFrame:
    """Join each probe to every target in its group that could be among its ``rank`` nearest (or farthest).

    Both inputs must be checkpointed points; probes have a unique ``probe`` id and targets a ``target`` id. A
    target may have a spatial extent, so that its true distance is up to ``radius`` better and up to ``slack``
    worse than the distance to its point. Rank 0 selects the targets whose radius covers the probe. The
    result has the probe columns plus ``target``, ``target_lat`` and ``target_lon``.
    """
    extent_columns = [
        name if name in targets.columns else F.lit(0.0).alias(name)
        for name in ("radius", "slack")
    ]
    targets = targets.select(*by, "target", *POINT, *extent_columns)
    passthrough_names = other_columns(probes, by)

    def search(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
        search_fn = partial(
            _search_candidates,
            passed_on=passthrough_names,
            space=space,
            rank=rank,
            farthest=farthest,
        )
        return apply_in_blocks(
            left,
            right,
            keys,
            search_fn,
            f"{schema_of(probes, passthrough_names)}, {_CANDIDATE_SCHEMA}",
            capacity,
        )

    if has_oversized_group(targets, by, capacity):
        targets = checkpoint(_with_pivots(targets, by, space, capacity))
        bounding_balls = targets.filter("target = pivot").withColumn(
            "radius", F.col("pivot_radius")
        )
        routed_probes = find_candidate_targets(
            probes, bounding_balls, by, space, rank, farthest, capacity
        )
        routed_probes = checkpoint(
            routed_probes.selectExpr(*probes.columns, "target as pivot")
        )
        min_bound = F.min("bound").over(Window.partitionBy(*by, "probe"))
        candidates = (
            search(routed_probes, targets, [*by, "pivot"])
            .withColumn("bound", min_bound)
            .filter("at_best <= bound")
        )
    else:
        candidates = search(probes, targets, by)
    return candidates.select(*probes.columns, "target", *_TARGET_POINT)


def nearest_other(
    points: DataFrame,
    by: Sequence[str],
    id_column: str,
    bounded: bool = False,
    capacity: int = TASK_POINTS,
) -> DataFrame:
    """Add ``neighbour_id`` and ``distance_deg`` for each point's nearest neighbour in its group, excluding itself.

    The input must be checkpointed. Distance is Euclidean in degrees, ties are broken by the smallest id, and
    single-point groups get nulls. Groups whose size is known to be ``bounded`` need only one shuffle.
    """
    if bounded:
        return _nearest_in_task(points, by, id_column).select(
            *points.columns, "neighbour_id", "distance_deg"
        )
    # Among points with duplicate coordinates, only the two with the smallest ids can be a nearest neighbour.
    targets = top_rows(
        points.selectExpr(*by, *POINT, f"{id_column} as target"),
        [*by, *POINT],
        ["target"],
        2,
    )
    probes = points.withColumnRenamed(id_column, "probe")
    distance_sql = "sqrt(pow(lat - target_lat, 2) + pow(lon - target_lon, 2))"
    return (
        find_candidate_targets(
            probes, checkpoint(targets), by, flat, rank=2, capacity=capacity
        )
        .groupBy(*probes.columns)
        .agg(
            F.expr(
                f"min(struct({distance_sql} as distance, target)) filter (where target != probe) as nearest"
            )
        )
        .withColumnRenamed("probe", id_column)
        .selectExpr(
            *points.columns,
            "nearest.target as neighbour_id",
            "nearest.distance as distance_deg",
        )
    )


def nearest_on_globe(
    probes: DataFrame, targets: DataFrame, capacity: int = TASK_POINTS
) -> DataFrame:
    """Add each probe's nearest ``target`` and its ``distance_km``; both are null if there are no targets.

    Ties are broken by the smallest target id.
    """
    all_probes, all_targets = (
        checkpoint(df.withColumn("world", F.lit(0))) for df in (probes, targets)
    )
    if all_targets.isEmpty():
        return probes.selectExpr(
            "*", "cast(null as bigint) as target", "cast(null as double) as distance_km"
        )
    distance = great_circle_km(*POINT, *_TARGET_POINT).alias("distance_km")
    return (
        find_candidate_targets(
            all_probes, all_targets, ["world"], globe, capacity=capacity
        )
        .groupBy(*probes.columns)
        .agg(F.min(F.struct(distance, "target")).alias("nearest"))
        .select(*probes.columns, "nearest.target", "nearest.distance_km")
    )


def group_diameters(
    points: DataFrame, by: Sequence[str], id_column: str, capacity: int = TASK_POINTS
) -> DataFrame:
    """Return each group's ``points`` count and ``diameter_km``, its maximum pairwise great-circle distance."""
    distance = great_circle_km(*POINT, *_TARGET_POINT)

    def compute_in_task(sites: DataFrame) -> DataFrame:
        schema = "points bigint, lat double, lon double, target_lat double, target_lon double"
        return apply_per_group(sites, by, _farthest_pair, schema).select(
            *by, "points", distance.alias("diameter_km")
        )

    def compute_in_tiles(sites: DataFrame) -> DataFrame:
        probes, targets = (
            sites.withColumnRenamed("site", name) for name in ("probe", "target")
        )
        return (
            find_candidate_targets(
                probes, targets, by, globe, farthest=True, capacity=capacity
            )
            .groupBy(*by, "probe", "copies")
            .agg(F.max(distance).alias("farthest_km"))
            .groupBy(*by)
            .agg(
                F.sum("copies").alias("points"),
                F.max("farthest_km").alias("diameter_km"),
            )
        )

    return dispatch_by_group_size(
        checkpoint(distinct_sites(points, by, id_column)),
        by,
        capacity,
        compute_in_task,
        compute_in_tiles,
    )


def _farthest_pair(sites: pa.Table) -> Columns:
    points = to_numpy_matrix(sites, POINT)
    i, j = divmod(
        euclidean_distances(globe(points), globe(points)).argmax(), len(points)
    )
    endpoints = zip((*POINT, *_TARGET_POINT), (*points[i], *points[j]))
    return {
        "points": [sites["copies"].to_numpy().sum()],
        **{name: [value] for name, value in endpoints},
    }


def _nearest_in_task(points: DataFrame, by: Sequence[str], id_column: str) -> DataFrame:
    passthrough_names = other_columns(points, by)

    def find_neighbours(group: pa.Table) -> Columns:
        group = group.sort_by(id_column)
        ids = group[id_column].to_numpy()
        coordinates = to_numpy_matrix(group, POINT)
        is_singleton = len(group) == 1
        distances = euclidean_distances(coordinates, coordinates)
        np.fill_diagonal(distances, np.inf)
        return {
            **passthrough_columns(group, passthrough_names),
            "neighbour_id": np.ma.array(
                ids[distances.argmin(axis=1)], mask=is_singleton
            ),
            "distance_deg": np.ma.array(distances.min(axis=1), mask=is_singleton),
        }

    schema = f"{schema_of(points, passthrough_names)}, neighbour_id bigint, distance_deg double"
    return apply_per_group(points, by, find_neighbours, schema)


def _with_pivots(
    targets: DataFrame, by: Sequence[str], space: Space, capacity: int
) -> DataFrame:
    """Add the ``pivot`` of each target's tile and the ``pivot_radius`` of the tile's bounding ball."""
    passthrough_names = other_columns(targets, by)

    def assign_pivot(tile: pa.Table) -> Columns:
        points = space(to_numpy_matrix(tile, POINT))
        ids, radius = to_numpy_arrays(tile, "target", "radius")
        bbox_centre = (
            points.min(axis=0, keepdims=True) + points.max(axis=0, keepdims=True)
        ) / 2
        pivot = euclidean_distances(bbox_centre, points).argmin()
        pivot_radius = (euclidean_distances(points[[pivot]], points) + radius).max()
        return {
            **passthrough_columns(tile, passthrough_names),
            "pivot": np.full(len(tile), ids[pivot]),
            "pivot_radius": np.full(len(tile), pivot_radius),
        }

    schema = (
        f"{schema_of(targets, passthrough_names)}, pivot bigint, pivot_radius double"
    )
    return apply_per_group(
        quadtree_tiles(targets, by, capacity), [*by, "tile"], assign_pivot, schema
    ).drop("tile")


def _search_candidates(
    probes: pa.Table,
    targets: pa.Table,
    passed_on: Sequence[str],
    space: Space,
    rank: int,
    farthest: bool,
) -> Columns:
    """Keep the targets whose distance lower bound is at most ``bound``, the ``rank``-th smallest upper bound."""
    probe_points = space(to_numpy_matrix(probes, POINT))
    target_points = space(to_numpy_matrix(targets, POINT))
    ids, lat, lon, radius, slack = to_numpy_arrays(
        targets, "target", *POINT, "radius", "slack"
    )
    candidates = []
    for chunk in row_slices(len(probes), len(targets)):
        distances = euclidean_distances(probe_points[chunk], target_points) * (
            -1 if farthest else 1
        )
        lower_bounds = distances - radius
        upper_bounds = distances + slack
        for _ in range(rank - 1):
            upper_bounds[np.arange(len(upper_bounds)), upper_bounds.argmin(axis=1)] = (
                np.inf
            )
        bound = (
            upper_bounds.min(axis=1) + _TIE_TOLERANCE
            if rank
            else np.zeros(len(upper_bounds))
        )
        probe_idx, target_idx = np.divmod(
            np.flatnonzero(lower_bounds <= bound[:, None]), len(targets)
        )
        candidates.append(
            (
                probe_idx + chunk.start,
                target_idx,
                lower_bounds[probe_idx, target_idx],
                bound[probe_idx],
            )
        )
    probe_idx, target_idx, lower_bounds, bound = map(np.concatenate, zip(*candidates))
    return {
        **passthrough_columns(probes, passed_on, probe_idx),
        "target": ids[target_idx],
        "target_lat": lat[target_idx],
        "target_lon": lon[target_idx],
        "at_best": lower_bounds,
        "bound": bound,
    }
