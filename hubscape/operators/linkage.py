"""Exact complete-linkage clustering on the globe, without a global distance matrix or a table of all pairs.

Two properties allow the algorithm to be distributed. First, merging never reduces the distance between clusters,
so mutual nearest neighbours can merge in any order and give the same tree as merging the closest pair first.
Second, the farthest members of two clusters are vertices of their convex hulls, so only hulls need to be shuffled.

Each pass partitions the open clusters (those that may still merge) into tiles of bounded size. A tile merges
mutual nearest neighbours that are closer to each other than to its boundary, since no outside cluster can then be
nearer. The first pass uses many small tiles, each with a distance matrix. The remaining clusters go to regions
with a fixed, larger capacity, which need no matrix and whose boundaries shift on every pass.

Merges can form a dependency chain, for example along a road with steadily increasing gaps between points. Such a
chain is inherently sequential, and each pass resolves it only within one region.
"""

import logging
import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscape.functions.geo import great_circle_km
from hubscape.operators import geometry
from hubscape.operators.geometry import POINT, TASK_POINTS
from hubscape.operators.groups import has_oversized_group, lookup_join
from hubscape.operators.nearest import find_candidate_targets
from hubscape.operators.neighbour_chain import OpenClusters
from hubscape.operators.tasks import (
    Columns,
    apply_per_group,
    to_numpy_arrays,
    passthrough_columns,
)
from hubscape.operators.tiles import quadtree_tiles, single_tiles
from hubscape.session import checkpoint, checkpoint_as_table, release_checkpoints

log = logging.getLogger(__name__)

# Hull vertices give the exact farthest distance only below a quarter of the Earth's circumference.
_HULL_RANGE_KM = 9000.0

# Tiles per region, and the maximum consecutive passes without progress (due to boundary placement) before failing.
REGION_TILES = 32
_MAX_IDLE_PASSES = 16

_MERGE_COLUMNS = ("parent", "height_km", "own_size", "joint_size")
_PASS_SCHEMA = (
    "site bigint, lat double, lon double, copies bigint, hub bigint, root bigint, position bigint, "
    "parent bigint, height_km double, own_size bigint, joint_size bigint, outline array<double>"
)


class _Merges(NamedTuple):
    """A batch of simultaneous merges in a tile: the clusters at rows ``high`` merge into those at rows ``low``."""

    low: np.ndarray
    high: np.ndarray
    height_km: np.ndarray


def complete_linkage(
    sites: DataFrame,
    by: Sequence[str],
    limit_km: float,
    full_tree: bool = False,
    capacity: int = TASK_POINTS,
    region_tiles: int = REGION_TILES,
) -> DataFrame:
    """Cluster the output of ``distinct_sites`` per group, or globally if ``by`` is empty.

    A cluster's id is its smallest ``site``, and ties are broken by the smallest pair of ids. Merging stops at
    ``limit_km`` unless ``full_tree`` is set. The checkpointed result has one row per site and adds:

    - ``hub``: the site's cluster at ``limit_km``, and ``root``: its cluster when merging stopped.
    - ``position``: the sum of ``copies`` before the site in the leaf order of ``root``, lower cluster id first.
    - ``own_size``: the sum of ``copies`` in the largest cluster that has this site as its id.
    - ``parent``, ``height_km`` and ``joint_size``: the id that cluster merged into, the merge distance, and
      the sum of ``copies`` in both clusters. These are null for a root.
    """
    ceiling_km = math.inf if full_tree else limit_km
    clusters = checkpoint(sites.select(*by, "site", *POINT, "copies")).withColumn(
        "outline", F.array(*POINT)
    )
    if not has_oversized_group(clusters, by, capacity):
        return checkpoint(
            _run_merge_pass(single_tiles(clusters), by, limit_km, ceiling_km).drop(
                "outline"
            )
        )
    tree = _merge_in_passes(
        clusters,
        by,
        limit_km,
        min(ceiling_km, _HULL_RANGE_KM),
        capacity,
        region_tiles * capacity,
    )
    if ceiling_km > _HULL_RANGE_KM and has_oversized_group(
        tree.filter("parent is null"), by, 1
    ):
        roots = single_tiles(_build_farthest_point_outlines(tree, by, capacity))
        tree = checkpoint(
            _graft_tree(tree, _run_merge_pass(roots, by, limit_km, ceiling_km), by)
        )
    return tree


def _merge_in_passes(
    clusters: DataFrame,
    by: Sequence[str],
    limit_km: float,
    ceiling_km: float,
    tile_size: int,
    region_size: int,
) -> DataFrame:
    first_pass = latest_pass = checkpoint_as_table(
        _run_merge_pass(
            quadtree_tiles(clusters, by, tile_size), by, limit_km, ceiling_km
        )
    )
    upper_tree, open_counts = None, []
    while True:
        clusters = latest_pass.filter("outline is not null").selectExpr(
            *by, "site", *POINT, "own_size as copies", "outline"
        )
        open_count, max_group_size = (
            clusters.groupBy(*by).count().agg(F.sum("count"), F.max("count")).first()
        )
        open_counts.append(open_count or 0)
        log.info(
            "linkage pass %d leaves %d clusters open", len(open_counts), open_counts[-1]
        )
        if not open_count:
            break
        if open_counts.count(open_count) > _MAX_IDLE_PASSES:
            raise RuntimeError(
                f"no region of {region_size} clusters can prove a merge; raise region_tiles"
            )
        is_oversized = max_group_size > region_size
        regions = (
            quadtree_tiles(clusters, by, region_size, len(open_counts))
            if is_oversized
            else single_tiles(clusters)
        )
        stale_checkpoints = () if upper_tree is None else (upper_tree, latest_pass)
        latest_pass = checkpoint_as_table(
            _run_merge_pass(regions, by, limit_km, ceiling_km, _find_chain_merges)
        )
        upper_tree = (
            latest_pass
            if upper_tree is None
            else checkpoint_as_table(_graft_tree(upper_tree, latest_pass, by))
        )
        release_checkpoints(*stale_checkpoints)
    if upper_tree is None:
        return first_pass.drop("outline")
    tree = checkpoint(_graft_tree(first_pass, upper_tree, by))
    release_checkpoints(first_pass, upper_tree, latest_pass)
    return tree


def _find_matrix_merges(
    outlines: list[np.ndarray], clearance: np.ndarray, ceiling_km: float
) -> tuple[list, np.ndarray]:
    return _apply_safe_merges(
        _farthest_distances(outlines), clearance.copy(), ceiling_km
    )


def _find_chain_merges(
    outlines: list[np.ndarray], clearance: np.ndarray, ceiling_km: float
) -> tuple[list, np.ndarray]:
    clusters = OpenClusters(outlines, clearance)
    return list(clusters.merges(ceiling_km)), clusters.still_open


def _run_merge_pass(
    tiles: DataFrame,
    by: Sequence[str],
    limit_km: float,
    ceiling_km: float,
    find_merges: Callable = _find_matrix_merges,
) -> DataFrame:
    merge_fn = partial(_merge_tile, find_merges, limit_km, ceiling_km)
    return apply_per_group(tiles, [*by, "tile"], merge_fn, _PASS_SCHEMA).drop("tile")


def _graft_tree(
    lower_tree: DataFrame, upper_tree: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Extend ``lower_tree`` with ``upper_tree``, whose sites are a subset of the lower tree's roots."""
    upper_fields = F.struct("hub", "root", "position", *_MERGE_COLUMNS).alias("later")
    root_updates = upper_tree.select(*by, F.col("site").alias("root"), upper_fields)
    return lookup_join(lower_tree, root_updates, [*by, "root"], "left").selectExpr(
        *by,
        "site",
        *POINT,
        "copies",
        "if(hub = root, coalesce(later.hub, hub), hub) as hub",
        "coalesce(later.root, root) as root",
        "position + coalesce(later.position, 0) as position",
        *(
            f"if(site = root, coalesce(later.{name}, {name}), {name}) as {name}"
            for name in _MERGE_COLUMNS
        ),
    )


def _build_farthest_point_outlines(
    tree: DataFrame, by: Sequence[str], capacity: int
) -> DataFrame:
    """Return the root clusters, each with an outline of its members farthest from every other root in its group.

    At this stage roots are nearly a quarter of the globe apart, so a group has at most a few dozen.
    """
    tree = tree.withColumn("world", F.lit(0))
    group_keys = [*by, "world"]
    roots = tree.filter("parent is null")
    roots_by_group = checkpoint(
        roots.groupBy(*group_keys)
        .agg(F.collect_list("root").alias("roots"))
        .filter("size(roots) > 1")
    )
    members = checkpoint(lookup_join(tree, roots_by_group, group_keys))
    probes = members.selectExpr(
        *by,
        "root",
        "site as probe",
        *POINT,
        "explode(array_remove(roots, root)) as other",
    )
    targets = members.selectExpr(*by, "root as other", "site as target", *POINT)
    pair = F.struct(
        great_circle_km(*POINT, "target_lat", "target_lon"),
        F.array(*POINT).alias("near_end"),
        F.array("target_lat", "target_lon").alias("far_end"),
    )
    outlines = (
        find_candidate_targets(
            probes,
            targets,
            [*by, "other"],
            geometry.globe,
            farthest=True,
            capacity=capacity,
        )
        .groupBy(*by, "root", "other")
        .agg(F.max(pair).alias("pair"))
        .selectExpr(
            *by,
            "explode(map(root, pair.near_end, other, pair.far_end)) as (site, point)",
        )
        .groupBy(*by, "site")
        .agg(F.flatten(F.collect_set("point")).alias("outline"))
    )
    return roots.selectExpr(*by, "site", *POINT, "own_size as copies").join(
        outlines, [*by, "site"]
    )


def _merge_tile(
    find_merges: Callable, limit_km: float, ceiling_km: float, tile: pa.Table
) -> Columns:
    """Apply every merge that is safe within the tile. A root keeps an ``outline`` only if it may merge again."""
    # Sort by id so that argmin breaks ties by the smallest id.
    tile = tile.sort_by("site")
    site_ids, copies, clearance = to_numpy_arrays(
        tile, "site", "copies", "clearance_km"
    )
    outlines = [outline.reshape(-1, 2) for outline in tile["outline"].to_numpy()]
    merges, still_open = find_merges(outlines, clearance, ceiling_km)
    tree = _merges_to_tree(merges, site_ids, copies, limit_km)
    merged_outlines = [None] * len(site_ids)
    outlines_by_root = {}
    for root, outline in zip(tree["root"].tolist(), outlines):
        outlines_by_root.setdefault(root, []).append(outline)
    for row in np.flatnonzero(still_open & (tree["root"] == site_ids)):
        points = np.concatenate(outlines_by_root[site_ids[row]])
        merged_outlines[row] = (
            points[geometry.spherical_hull_corners(points)]
            if len(points) > 4
            else points
        ).ravel()
    return {
        **passthrough_columns(tile, ["site", *POINT, "copies"]),
        **tree,
        "outline": merged_outlines,
    }


def _farthest_distances(outlines: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise farthest-point distances between outlines, with infinity on the diagonal."""
    points = np.concatenate(outlines)
    offsets = np.cumsum([0, *map(len, outlines)])
    distances = np.empty((len(outlines), len(outlines)))
    for chunk in geometry.row_slices(len(outlines), len(points) ** 2 // len(outlines)):
        chunk_offset = offsets[chunk.start]
        block = geometry.haversines(
            points[chunk_offset : offsets[chunk.stop]], points[chunk_offset:]
        )
        if len(points) > len(outlines):
            block = np.maximum.reduceat(
                block, offsets[chunk.start : -1] - chunk_offset, axis=1
            )
            block = np.maximum.reduceat(block, offsets[chunk] - chunk_offset, axis=0)
        block = geometry.arc_km(np.sqrt(block))
        distances[chunk, chunk.start :], distances[chunk.start :, chunk] = (
            block,
            block.T,
        )
    np.fill_diagonal(distances, np.inf)
    return distances


def _apply_safe_merges(
    distances: np.ndarray, clearance: np.ndarray, ceiling_km: float
) -> tuple[list[_Merges], np.ndarray]:
    """Repeatedly merge mutual nearest neighbours that are closer to each other than to the tile boundary.

    Updates ``distances`` and ``clearance`` in place. Returns the merges and a mask of the rows that remain open.
    """
    rows = np.arange(len(distances))
    nearest = distances.argmin(axis=1)
    merges = []
    while True:
        nearest_km = distances[rows, nearest]
        is_safe = (nearest_km <= ceiling_km) & (nearest_km < clearance)
        low = np.flatnonzero(
            is_safe & is_safe[nearest] & (nearest[nearest] == rows) & (rows < nearest)
        )
        if not len(low):
            return merges, np.isfinite(clearance) & (
                np.minimum(nearest_km, clearance) <= ceiling_km
            )
        high = nearest[low]
        merges.append(_Merges(low, high, nearest_km[low]))
        clearance[low] = np.maximum(clearance[low], clearance[high])
        distances[low] = np.maximum(distances[low], distances[high])
        distances[:, low] = np.maximum(distances[:, low], distances[:, high])
        distances[high] = distances[:, high] = np.inf
        # Distances never decrease, so only rows whose nearest neighbour was merged need recomputing.
        stale = np.isin(nearest, [low, high])
        nearest[stale] = distances[stale].argmin(axis=1)
        nearest[high] = high


def _merges_to_tree(
    merges: list[_Merges], site_ids: np.ndarray, copies: np.ndarray, limit_km: float
) -> Columns:
    size = copies.copy()
    joint_size = np.zeros_like(copies)
    for low, high, _ in merges:
        size[low] = joint_size[high] = size[low] + size[high]
    parent = site_ids.copy()
    root = site_ids.copy()
    hub = site_ids.copy()
    height = np.zeros(len(site_ids))
    position = np.zeros_like(copies)
    for low, high, height_km in reversed(merges):
        parent[high], root[high], height[high] = site_ids[low], root[low], height_km
        hub[high] = np.where(height_km <= limit_km, hub[low], site_ids[high])
        position[high] = position[low] + joint_size[high] - size[high]
    is_root = root == site_ids
    return {
        "hub": hub,
        "root": root,
        "position": position,
        "parent": np.ma.array(parent, mask=is_root),
        "height_km": np.ma.array(height, mask=is_root),
        "own_size": size,
        "joint_size": np.ma.array(joint_size, mask=is_root),
    }
