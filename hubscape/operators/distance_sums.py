"""Sum the distances from each probe to all members of its group, using a configurable summation method.

``exact`` evaluates every pair, in blocks distributed across the cluster. ``multilevel`` runs in near-linear time:

For a probe far enough from a tile, distance varies smoothly across that tile. Its members can therefore be
replaced by a small grid of weighted proxy points, its Chebyshev interpolation nodes, which give the same sum to
about twelve digits. A large group's sum is the sum over all its proxy points, which is the same problem at a
tenth of the size, plus a near-field correction (members minus proxy points) for the few tiles near the probe.
This is multilevel summation with barycentric Lagrange interpolation (Wang, Krasny and Tlupova, 2020).
"""

import logging
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscape.operators.geometry import (
    POINT,
    TASK_POINTS,
    Space,
    globe,
    row_slices,
    euclidean_distances,
    distances_in_space,
)
from hubscape.operators.groups import has_oversized_group, other_columns
from hubscape.operators.nearest import find_candidate_targets
from hubscape.operators.tasks import (
    Columns,
    apply_in_blocks,
    apply_per_group,
    passthrough_columns,
    to_numpy_matrix,
    schema_of,
)
from hubscape.operators.tiles import quadtree_tiles
from hubscape.session import checkpoint, checkpoint_as_table

log = logging.getLogger(__name__)

EXACT, MULTILEVEL = "exact", "multilevel"
TILE_MEMBERS = 2 * TASK_POINTS

# Interpolation nodes per axis, and the distance in tile half-widths beyond which interpolation is accurate.
_INTERPOLATION_NODES = 14
_NEAR_HALF_WIDTHS = 3

# In wider tiles, the meridians converge too quickly to reach that accuracy.
_MAX_WIDTH_DEGREES = 10

_TILE_SCHEMA = "role string, lat double, lon double, value double"


def validate_summation(summation: str) -> str:
    """Return ``summation`` if it is a supported method; otherwise raise ``ValueError``."""
    if summation not in (EXACT, MULTILEVEL):
        raise ValueError(f"summation is {EXACT!r} or {MULTILEVEL!r}, not {summation!r}")
    return summation


def distance_sums(
    probes: DataFrame,
    members: DataFrame,
    by: Sequence[str],
    space: Space,
    summation: str,
    capacity: int = TILE_MEMBERS,
) -> DataFrame:
    """Return each probe's columns with partial sums over its group, for the caller to aggregate.

    Both inputs must be checkpointed points: probes with a ``probe`` id, members with a ``weight``. The sums are
    ``mass`` (weight), ``total`` (weight times distance) and ``squares`` (weight times squared distance).
    """
    partial_sums = []
    members = members.select(*by, *POINT, F.col("weight").cast("double"))
    while validate_summation(summation) == MULTILEVEL and has_oversized_group(
        members, by, capacity
    ):
        tiled = quadtree_tiles(members, by, capacity).withColumn(
            "tile", F.shiftrightunsigned("tile", 1)
        )
        tiles = checkpoint_as_table(
            apply_per_group(
                tiled, [*by, "tile"], lambda t: _replace(t, space), _TILE_SCHEMA
            )
        )
        corrections = tiles.filter("role = 'correction'").selectExpr(
            *by, "tile", *POINT, "value as weight"
        )
        if corrections.isEmpty():
            log.warning(
                "the remaining tiles are too sparse or too wide for stand-ins; their members are measured"
            )
            break
        partial_sums.append(
            _compute_partial_sums(
                _find_near_tiles(probes, tiles, by, space),
                corrections,
                [*by, "tile"],
                space,
            ).drop("tile")
        )
        members = tiles.filter("role = 'member'").selectExpr(
            *by, *POINT, "value as weight"
        )
    return reduce(
        DataFrame.unionByName,
        partial_sums,
        _compute_partial_sums(probes, members, by, space),
    )


def _compute_partial_sums(
    probes: DataFrame, members: DataFrame, keys: Sequence[str], space: Space
) -> DataFrame:
    probe_columns = other_columns(probes, keys)

    def sum_block_pair(probe_block: pa.Table, member_block: pa.Table) -> Columns:
        origins = space(to_numpy_matrix(probe_block, POINT))
        destinations = space(to_numpy_matrix(member_block, POINT))
        weight = member_block["weight"].to_numpy()
        total, sum_squares = np.empty((2, len(origins)))
        for row_slice in row_slices(len(origins), len(destinations)):
            distance = distances_in_space(origins[row_slice], destinations, space)
            total[row_slice], sum_squares[row_slice] = (
                distance @ weight,
                np.square(distance) @ weight,
            )
        sums = {
            "mass": np.full(len(total), weight.sum()),
            "total": total,
            "squares": sum_squares,
        }
        return {**passthrough_columns(probe_block, probe_columns), **sums}

    schema = (
        f"{schema_of(probes, probe_columns)}, mass double, total double, squares double"
    )
    return apply_in_blocks(
        probes,
        members,
        keys,
        sum_block_pair,
        schema,
        TILE_MEMBERS + _INTERPOLATION_NODES**2,
    )


def _find_near_tiles(
    probes: DataFrame, tiles: DataFrame, by: Sequence[str], space: Space
) -> DataFrame:
    """Pair each probe with every ``tile`` for which it needs a near-field correction."""
    zones = tiles.filter("role in ('near', 'opposite')").selectExpr(
        *by, "if(role = 'near', tile, ~tile) as target", *POINT, "value as radius"
    )
    matches = find_candidate_targets(probes, zones, by, space, rank=0)
    return checkpoint(
        matches.selectExpr(*probes.columns, "greatest(target, ~target) as tile")
    )


def _replace(tile: pa.Table, space: Space) -> Columns:
    """Return a tile's ``member`` rows for the next level, replaced by proxy points where possible.

    A replaced tile also emits its correction rows and the zones in which they apply.
    """
    points = to_numpy_matrix(tile, POINT)
    weight = tile["weight"].to_numpy()
    centre = (points.max(axis=0) + points.min(axis=0)) / 2
    half_extent = np.ptp(points, axis=0) / 2
    if len(points) <= 2 * _INTERPOLATION_NODES**2 or (
        space is globe and 2 * half_extent.max() > _MAX_WIDTH_DEGREES
    ):
        return _rows(member=(points, weight))

    nodes = chebyshev.chebpts1(_INTERPOLATION_NODES)
    scaled = (points - centre) / np.where(half_extent > 0, half_extent, 1)
    basis = chebyshev.chebvander(scaled.T, _INTERPOLATION_NODES - 1) @ np.linalg.inv(
        chebyshev.chebvander(nodes, _INTERPOLATION_NODES - 1)
    )
    proxy_points = centre + half_extent * np.column_stack(
        [nodes.repeat(_INTERPOLATION_NODES), np.tile(nodes, _INTERPOLATION_NODES)]
    )
    proxy_weights = ((basis[0].T * weight) @ basis[1]).ravel()

    half_width = euclidean_distances(
        space(centre[None]), space(centre + np.diag(half_extent))
    ).max()
    zones = {"near": (centre[None], [_NEAR_HALF_WIDTHS * half_width])}
    if space is globe:
        # Great-circle distance is also non-smooth at the antipode.
        zones["opposite"] = (centre[None] * [-1, 1] + [0, 180], zones["near"][1])
    correction = np.vstack([points, proxy_points]), np.concatenate(
        [weight, -proxy_weights]
    )
    return _rows(member=(proxy_points, proxy_weights), correction=correction, **zones)


def _rows(**roles: tuple) -> Columns:
    points, values = zip(*roles.values())
    lat, lon = np.vstack(points).T
    role = np.repeat(list(roles), list(map(len, points)))
    return {"role": role, "lat": lat, "lon": lon, "value": np.concatenate(values)}
