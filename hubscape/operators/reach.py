"""Great-circle distance joins, implemented as equi-joins on grid cells."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubscape.functions.geo import (
    EARTH_RADIUS_KM,
    chord_to_arc,
    cartesian_km,
    arc_to_chord,
)
from hubscape.operators.components import connected_components
from hubscape.operators.geometry import POINT
from hubscape.operators.groups import (
    BLOCK_ROWS,
    dispatch_by_group_size,
    join_in_blocks,
    lookup_join,
)
from hubscape.operators.tiles import quadtree_tiles, single_tiles
from hubscape.session import checkpoint

PATCH_SITES = 256

_AXES = ("x", "y", "z")
_CELL = ("band", "slot")
_CUBE = ("cube_x", "cube_y", "cube_z")

# Patch cell size, in multiples of the distance limit. A search circle overlaps four cells, versus nine at half the size.
_PATCH_CELL_LIMITS = 2

# Tolerance for floating-point error in comparisons that use a bound rather than an exact distance.
_MARGIN_KM = 1e-9


def pairs_within(
    points: DataFrame, id_column: str, limit_km: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return all pairs of checkpointed points within ``limit_km``, as ``id_a`` < ``id_b`` and ``distance_km``."""
    cartesian_points = points.withColumns(cartesian_km())
    left = cartesian_points.selectExpr(f"{id_column} as id_a", *POINT, *_AXES)
    right = cartesian_points.selectExpr(
        f"{id_column} as id_b", *POINT, *(f"{axis} as other_{axis}" for axis in _AXES)
    )
    chord = F.expr(_chord_sql("{}", "other_{}"))
    return (
        join_in_blocks(
            _explode_neighbour_cells(left, limit_km),
            _to_grid_cells(right, limit_km),
            _CELL,
            block_rows,
        )
        .filter(F.expr("id_a < id_b") & (chord <= arc_to_chord(limit_km)))
        .select("id_a", "id_b", chord_to_arc(chord).alias("distance_km"))
    )


def count_within(
    probes: DataFrame,
    targets: DataFrame,
    limit_km: float,
    patch_sites: int = PATCH_SITES,
) -> DataFrame:
    """Sum the target ``copies`` within ``limit_km`` of each probe ``site`` as ``reached``.

    Both inputs must be checkpointed sites. Probes with no target in range are omitted.
    """
    patches = _build_patches(_with_cubes(targets, limit_km), limit_km, patch_sites)
    matches = _find_parts_in_range(probes.select("site", *POINT), patches, limit_km)
    return matches.groupBy("site").agg(F.sum("part.copies").alias("reached"))


def assign_connected_zones(
    sites: DataFrame, limit_km: float, patch_sites: int = PATCH_SITES
) -> DataFrame:
    """Add ``zone`` to checkpointed sites: the smallest site id reachable through hops of at most ``limit_km``.

    All sites in a cube whose diagonal is the limit are connected, so the graph has one node per cube, not per site.
    """
    sites_with_cubes = _with_cubes(sites, limit_km)
    nodes = checkpoint(
        lookup_join(
            sites_with_cubes,
            sites_with_cubes.groupBy(*_CUBE).agg(F.min("site").alias("node")),
            _CUBE,
        )
    )
    patches = _build_patches(
        nodes.withColumnRenamed("node", "other_node"),
        limit_km,
        patch_sites,
        "other_node",
    )
    edges = (
        _find_parts_in_range(
            nodes.select("site", "node", *_CUBE, *POINT), patches, limit_km
        )
        .filter("node < other_node")
        .select("node", "other_node", *_CUBE)
        .distinct()
    )
    labelled = lookup_join(nodes, connected_components(edges, _CUBE), ["node"], "left")
    return labelled.select(
        *sites.columns, F.coalesce("component", "node").alias("zone")
    )


def _with_cubes(sites: DataFrame, limit_km: float) -> DataFrame:
    side_km = arc_to_chord(limit_km) / math.sqrt(3)
    cubes = {
        cube: F.floor((F.col(axis) + EARTH_RADIUS_KM) / side_km)
        for cube, axis in zip(_CUBE, _AXES)
    }
    return sites.withColumns(cartesian_km()).withColumns(cubes)


def _build_patches(
    sites: DataFrame, limit_km: float, patch_sites: int, *cube_columns: str
) -> DataFrame:
    """Aggregate nearby sites in the same cube and cell into patches: ``members`` and a bounding ball, ``whole``.

    Only cubes with more than ``patch_sites`` sites are subdivided, since that shuffles their sites many times.
    """
    tiles = dispatch_by_group_size(
        sites,
        _CUBE,
        patch_sites,
        single_tiles,
        lambda oversized: quadtree_tiles(oversized, _CUBE, patch_sites),
    )
    centroid = [F.avg(axis).alias(axis) for axis in _AXES]
    radius_sql = f"array_max(transform(members, one -> {_chord_sql('one.{}', 'whole.{}')})) + {_MARGIN_KM} as radius"
    return checkpoint(
        _to_grid_cells(tiles, _PATCH_CELL_LIMITS * limit_km)
        .groupBy(*_CELL, *_CUBE, "tile", *cube_columns)
        .agg(
            F.collect_list(F.struct(*_AXES, "copies")).alias("members"),
            F.struct(*centroid, F.sum("copies").alias("copies")).alias("whole"),
        )
        .selectExpr(*_CELL, *cube_columns, "members", "whole", radius_sql)
    )


def _find_parts_in_range(
    probes: DataFrame, patches: DataFrame, limit_km: float
) -> DataFrame:
    """Join each probe to every ``part`` within ``limit_km``: either a whole patch or one of its sites.

    Patches entirely in range match as one row and those entirely out of range are pruned, so per-site distances
    are computed only near the boundary of a probe's search circle.
    """
    max_chord = arc_to_chord(limit_km)
    centroid_distance = F.expr(_chord_sql("{}", "whole.{}"))
    radius = F.col("radius")
    parts = F.when(centroid_distance + radius <= max_chord, F.array("whole")).otherwise(
        F.col("members")
    )
    probe_cells = _explode_neighbour_cells(
        probes.withColumns(cartesian_km()), limit_km, _PATCH_CELL_LIMITS
    )
    return (
        join_in_blocks(probe_cells, patches, _CELL)
        .filter(centroid_distance - radius <= max_chord)
        .withColumn("part", F.explode(parts))
        .filter(F.expr(_chord_sql("{}", "part.{}")) <= max_chord)
    )


def _to_grid_cells(points: DataFrame, cell_km: float) -> DataFrame:
    """Replace coordinates with their grid cell: a latitude ``band`` of height ``cell_km`` and a longitude ``slot``."""
    banded = points.withColumn("band", _band(cell_km, 0)).withColumn(
        "slots", _slot_count(cell_km)
    )
    return banded.withColumn("slot", F.pmod(_slot(0), "slots")).drop("slots", *POINT)


def _explode_neighbour_cells(
    points: DataFrame, limit_km: float, cell_scale: int = 1
) -> DataFrame:
    """Emit one row per cell that a point's search circle can overlap. The cell size is ``cell_scale * limit_km``."""
    cell_km = cell_scale * limit_km
    radius_cells = 1 / cell_scale
    bands = F.sequence(_band(cell_km, -radius_cells), _band(cell_km, radius_cells))
    banded = points.withColumn("band", F.explode(bands)).withColumn(
        "slots", _slot_count(cell_km)
    )
    # Near a pole the circle may span every slot in a band, so cap the range to avoid duplicates.
    slots = F.sequence(
        _slot(-radius_cells),
        F.least(_slot(radius_cells), _slot(-radius_cells) + F.col("slots") - 1),
    )
    return (
        banded.withColumn("slot", F.explode(slots))
        .withColumn("slot", F.pmod("slot", "slots"))
        .drop("slots", *POINT)
    )


def _band(cell_km: float, offset: float) -> Column:
    return F.floor(F.radians("lat") / _km_to_radians(cell_km) + offset)


def _slot_count(cell_km: float) -> Column:
    """Return the number of slots in a band, sized to be ``cell_km`` wide at the band's poleward edge."""
    angle = _km_to_radians(cell_km)
    edge_lat = F.expr("greatest(abs(band), abs(band + 1))") * angle
    slot_width = F.asin(math.sin(angle) / F.cos(edge_lat))
    return F.when(
        edge_lat + angle < math.pi / 2, F.floor(math.tau / slot_width)
    ).otherwise(1)


def _slot(offset: float) -> Column:
    """Return the slot index ``offset`` slots east of the point, without wrapping at the antimeridian."""
    return F.floor((F.col("lon") + 180) / 360 * F.col("slots") + offset)


def _km_to_radians(limit_km: float) -> float:
    return (limit_km + _MARGIN_KM) / EARTH_RADIUS_KM


def _chord_sql(left_template: str, right_template: str) -> str:
    """Build SQL for the chord distance between two points, given column name templates with an axis placeholder."""
    deltas = [
        f"({left_template.format(axis)} - {right_template.format(axis)})"
        for axis in _AXES
    ]
    return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"
