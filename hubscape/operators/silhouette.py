"""Silhouette scores using plain Euclidean distance; MLlib's evaluator supports only squared Euclidean and cosine."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubscape.operators.distance_sums import EXACT, validate_summation, distance_sums
from hubscape.operators.geometry import (
    POINT,
    TASK_POINTS,
    flat,
    row_slices,
    euclidean_distances,
)
from hubscape.operators.groups import (
    dispatch_by_group_size,
    other_columns,
    with_group_totals,
)
from hubscape.operators.nearest import find_candidate_targets
from hubscape.operators.tasks import (
    Columns,
    apply_per_group,
    to_numpy_arrays,
    passthrough_columns,
    to_numpy_matrix,
    schema_of,
)
from hubscape.session import checkpoint

SECTORS = 32

_CENTROID = {axis: f"sum(copies * {axis}) / sum(copies)" for axis in POINT}


def with_silhouettes(
    sites: DataFrame,
    by: Sequence[str],
    cluster_column: str,
    capacity: int = TASK_POINTS,
    summation: str = EXACT,
) -> DataFrame:
    """Add ``silhouette`` to checkpointed sites, using ``cluster_column`` as the cluster label within each group.

    Groups with a single cluster are dropped. In an oversized group, each site is compared only with its own
    cluster and the few candidates for its nearest cluster. Those distances are summed by :mod:`distance_sums`
    using the given ``summation`` method.
    """
    validate_summation(summation)
    return dispatch_by_group_size(
        sites,
        by,
        capacity,
        lambda small: _score_groups_in_task(small, by, cluster_column),
        lambda oversized: _mean_distances_by_cluster(
            oversized, by, cluster_column, capacity, summation
        ),
    )


def mean_silhouette(scored_sites: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's ``points`` count and ``score``, the mean ``silhouette`` weighted by ``weight``."""
    score = F.expr("sum(weight * silhouette) / sum(weight) as score")
    return scored_sites.groupBy(*by).agg(F.sum("copies").alias("points"), score)


def build_coreset(
    sites: DataFrame, by: Sequence[str], cluster_column: str, sectors: int = SECTORS
) -> DataFrame:
    """Reduce each cluster's weighted sites to a few hundred representatives with nearly the same silhouettes.

    Sites are binned on a log-polar grid around the cluster's centroid. Each site moves by a small fraction of
    its distance from the centroid, which is at most its mean distance to the cluster. Mean distances therefore
    keep their relative accuracy even if the cluster has dense regions or outliers.
    """
    # Round to nine decimals so the centroid is independent of summation order and reruns produce the same bins.
    centroid_columns = {
        f"centre_{axis}": F.expr(f"round({mean_sql}, 9)")
        for axis, mean_sql in _CENTROID.items()
    }
    delta_lat, delta_lon = (F.col(axis) - F.col(f"centre_{axis}") for axis in POINT)
    bin_width = math.tau / sectors
    ring = F.floor(F.log(F.hypot(delta_lat, delta_lon)) / bin_width)
    sector = F.round(F.atan2(delta_lat, delta_lon) / bin_width)
    return (
        with_group_totals(sites, [*by, cluster_column], **centroid_columns)
        .groupBy(*by, cluster_column, ring, sector)
        .agg(
            F.min("site").alias("site"),
            F.sum("copies").alias("copies"),
            F.sum("weight").alias("weight"),
            *(
                F.expr(f"if(count(*) = 1, min({axis}), {mean_sql}) as {axis}")
                for axis, mean_sql in _CENTROID.items()
            ),
        )
        .select(*by, cluster_column, "site", *POINT, "copies", "weight")
    )


def compute_local_silhouettes(
    points: np.ndarray, copies: np.ndarray, labelings: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute silhouettes within one task for several labelings, reusing the same pairwise distances."""
    memberships = [
        labels[:, None] == np.arange(labels.max() + 1) for labels in labelings
    ]
    weights = np.hstack(memberships) * copies[:, None].astype(np.float64)
    chunks = row_slices(len(points), len(points))
    totals = np.concatenate(
        [euclidean_distances(points[chunk], points) @ weights for chunk in chunks]
    )
    split_indices = np.cumsum([is_member.shape[1] for is_member in memberships])
    silhouettes = []
    for is_member, cluster_totals in zip(memberships, np.hsplit(totals, split_indices)):
        cluster_sizes = copies @ is_member
        peer_counts = is_member @ cluster_sizes - 1
        intra_dist = cluster_totals[is_member] / np.maximum(peer_counts, 1)
        inter_dist = np.where(is_member, np.inf, cluster_totals / cluster_sizes).min(
            axis=1
        )
        is_defined = (
            (peer_counts > 0) & np.isfinite(inter_dist) & (intra_dist != inter_dist)
        )
        silhouettes.append(
            np.divide(
                inter_dist - intra_dist,
                np.maximum(intra_dist, inter_dist),
                np.zeros(len(intra_dist)),
                where=is_defined,
            )
        )
    return silhouettes


def _score_groups_in_task(
    sites: DataFrame, by: Sequence[str], cluster_column: str
) -> DataFrame:
    passthrough_names = other_columns(sites, by)

    def score_group(group: pa.Table) -> Columns:
        group = group.sort_by("site")
        cluster_ids, copies = to_numpy_arrays(group, cluster_column, "copies")
        labels = np.unique(cluster_ids, return_inverse=True)[1]
        if not labels.any():
            return {}
        (silhouettes,) = compute_local_silhouettes(
            to_numpy_matrix(group, POINT), copies, [labels]
        )
        return {
            **passthrough_columns(group, passthrough_names),
            "silhouette": silhouettes,
        }

    return apply_per_group(
        sites,
        by,
        score_group,
        f"{schema_of(sites, passthrough_names)}, silhouette double",
    )


def _mean_distances_by_cluster(
    sites: DataFrame,
    by: Sequence[str],
    cluster_column: str,
    capacity: int,
    summation: str,
) -> DataFrame:
    site_cluster_pairs = _candidate_nearest_clusters(
        sites, by, cluster_column, capacity
    ).union(sites.selectExpr("*", f"{cluster_column} as measured"))
    members = sites.selectExpr(
        *by, f"{cluster_column} as measured", *POINT, "copies as weight"
    )
    probes = checkpoint(site_cluster_pairs.withColumnRenamed("site", "probe"))
    return (
        distance_sums(probes, members, [*by, "measured"], flat, summation)
        .withColumnRenamed("probe", "site")
        .groupBy(*sites.columns, "measured")
        .agg(
            F.expr(
                f"try_divide(sum(total), round(sum(mass)) - int(measured = {cluster_column})) as mean"
            )
        )
        .groupBy(*sites.columns)
        .agg(
            F.expr(f"min(mean) filter (where measured = {cluster_column}) as own"),
            F.expr(f"min(mean) filter (where measured != {cluster_column}) as rival"),
        )
        .filter("rival is not null")
        .selectExpr(
            *sites.columns,
            "coalesce(try_divide(rival - own, greatest(own, rival)), 0) as silhouette",
        )
    )


def _candidate_nearest_clusters(
    sites: DataFrame, by: Sequence[str], cluster_column: str, capacity: int
) -> DataFrame:
    """Pair each site with every other cluster (``measured``) that could be its nearest by mean distance.

    The mean distance to a cluster is at least the distance to its centroid, and at most that plus its RMS spread.
    """
    # Using raw moments loses a few millionths of a degree of the spread; the added epsilon compensates for that.
    spread_sql = "sqrt(abs(mean_square - lat * lat - lon * lon) + 1e-9) as slack"
    centroids = checkpoint(
        sites.groupBy(*by, F.col(cluster_column).alias("measured"))
        .agg(
            F.min("site").alias("target"),
            F.expr(
                "sum(copies * (lat * lat + lon * lon)) / sum(copies) as mean_square"
            ),
            *(F.expr(mean_sql).alias(axis) for axis, mean_sql in _CENTROID.items()),
        )
        .selectExpr("*", spread_sql)
    )
    # Request the two nearest clusters, since the nearest may be the site's own.
    return (
        find_candidate_targets(
            sites.withColumnRenamed("site", "probe"),
            centroids,
            by,
            flat,
            rank=2,
            capacity=capacity,
        )
        .withColumnRenamed("probe", "site")
        .join(centroids.select(*by, "target", "measured"), [*by, "target"])
        .filter(f"measured != {cluster_column}")
        .select(*sites.columns, "measured")
    )
