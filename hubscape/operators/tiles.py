"""Quadtree partitioning of points into square tiles with bounded row counts, regardless of spatial skew."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubscape.functions.geo import EARTH_RADIUS_KM
from hubscape.operators.geometry import POINT
from hubscape.operators.groups import lookup_join
from hubscape.session import checkpoint

# Level 0 is a single 360-degree tile. Each level halves the side length, down to about a micrometre.
_MAX_LEVEL = 45
_LEVELS_PER_PASS = 9

# Grid offsets per shift. Irrational steps ensure that tile borders never repeat across shifts.
_SHIFT_STEPS = (0.7548776662466927, 0.5698402909980532)

_AXES = ("north", "east")
_CELL = ("cell_north", "cell_east")


def distinct_sites(
    points: DataFrame, by: Sequence[str], id_column: str, **aggregates: Column
) -> DataFrame:
    """Deduplicate by group and coordinates, returning ``site`` (minimum ID), ``copies`` and any ``aggregates``.

    Spatial operators run on sites to avoid skew: a building with a third of all rows costs the same as any other.
    """
    return points.groupBy(*by, *POINT).agg(
        F.min(id_column).alias("site"),
        F.count("*").alias("copies"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def single_tiles(points: DataFrame) -> DataFrame:
    """Assign all points to tile 0. A fast path for :func:`quadtree_tiles` when every group fits in one tile."""
    return points.selectExpr("*", "0L as tile", "double('inf') as clearance_km")


def quadtree_tiles(
    points: DataFrame, by: Sequence[str], capacity: int, shift: int = 0
) -> DataFrame:
    """Assign each point a ``tile``: the largest grid square with at most ``capacity`` points from its group.

    ``points`` must be checkpointed. All points of the same group within ``clearance_km`` of a point share its
    tile. Change ``shift`` to offset the grid.
    """
    lat_step, lon_step = _SHIFT_STEPS
    grid_points = points.withColumns(
        {
            "north": F.col("lat") + (90 + shift * lat_step % 1 * 179),
            "east": F.pmod(
                F.col("lon") + (180 + shift * lon_step % 1 * 360), F.lit(360)
            ),
        }
    )
    level = F.col("level")
    tile_id = F.xxhash64(level, *(_tile_index(axis, level) for axis in _AXES))
    # Salt cells that still exceed capacity at the finest level, using a hash of the row.
    salted_tile_id = F.xxhash64(
        *_CELL, F.pmod(F.xxhash64(*points.columns), F.ceil(F.col("count") / capacity))
    )
    return _with_tile_levels(grid_points, by, capacity).select(
        *points.columns,
        F.when(level.isNull(), salted_tile_id).otherwise(tile_id).alias("tile"),
        F.when(level.isNull(), 0.0)
        .when(level == 0, math.inf)
        .otherwise(_border_distance_km())
        .alias("clearance_km"),
    )


def _with_tile_levels(
    pending: DataFrame, by: Sequence[str], capacity: int
) -> DataFrame:
    """Add each point's tile ``level``, its finest cell and that cell's ``count``.

    Each pass counts points per fine cell and evaluates nine levels from those counts alone. Only points in cells
    still over capacity continue to the next pass. Levels much coarser than the widest group are skipped.
    """
    width = F.expr("greatest(max(north) - min(north), max(east) - min(east)) as width")
    max_width = pending.groupBy(*by).agg(width).agg(F.max("width")).first()[0] or 0
    depth, resolved = int(math.log2(360 / max(max_width, 1e-8))), []
    while True:
        # Include level 0 in the first pass so that groups within capacity are not split.
        candidates = ([] if resolved else [0]) + list(
            range(depth + 1, depth + _LEVELS_PER_PASS + 1)
        )
        depth = candidates[-1]
        binned = pending.withColumns(
            {cell: _tile_index(axis, F.lit(depth)) for cell, axis in zip(_CELL, _AXES)}
        )
        levels = checkpoint(
            _coarsest_fitting_levels(
                binned.groupBy(*by, *_CELL).count(), by, candidates, capacity
            )
        )
        with_levels = lookup_join(binned, levels, [*by, *_CELL])
        if depth >= _MAX_LEVEL or levels.filter("level is null").isEmpty():
            return reduce(DataFrame.unionByName, resolved, with_levels)
        resolved.append(with_levels.filter("level is not null"))
        pending = checkpoint(
            with_levels.filter("level is null").select(*pending.columns)
        )


def _tile_index(axis: str, level: Column) -> Column:
    return F.floor(F.col(axis) / 360 * F.pow(F.lit(2), level))


def _coarsest_fitting_levels(
    cells: DataFrame, by: Sequence[str], candidates: list[int], capacity: int
) -> DataFrame:
    """Find the coarsest candidate level at which each cell's tile is within ``capacity``, or null if there is none."""
    tile_indices = [
        F.expr(f"shiftright({cell}, {candidates[-1]} - level)") for cell in _CELL
    ]
    return (
        cells.withColumn("level", F.explode(F.lit(candidates)))
        .withColumn(
            "held", F.sum("count").over(Window.partitionBy(*by, "level", *tile_indices))
        )
        .groupBy(*cells.columns)
        .agg(F.expr(f"min(level) filter (where held <= {capacity}) as level"))
    )


def _border_distance_km() -> Column:
    """Return a point's distance to the nearest border of its tile, minus a margin for floating-point error."""
    side = 360 / F.pow(F.lit(2), "level")
    north, east = (
        F.radians(side / 2 - F.abs(F.pmod(axis, side) - side / 2)) for axis in _AXES
    )
    return (
        EARTH_RADIUS_KM * F.least(north, F.asin(F.cos(F.radians("lat")) * F.sin(east)))
        - 1e-9
    )
