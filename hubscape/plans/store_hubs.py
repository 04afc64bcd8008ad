"""Robot hub placement: complete-linkage store clusters in which every trip meets the delivery time limit."""

import logging
import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.geo import TravelModel
from hubscape.operators.cophenetic import (
    COARSE_LEAVES,
    coarsen_tree,
    cophenetic_correlation,
)
from hubscape.operators.distance_sums import EXACT
from hubscape.operators.geometry import POINT
from hubscape.operators.groups import lookup_join
from hubscape.operators.linkage import complete_linkage
from hubscape.operators.nearest import group_diameters
from hubscape.operators.tiles import distinct_sites
from hubscape.plans.reporting import log_map_centre
from hubscape.plans.stores import located_stores, areas_with_hulls, store_points
from hubscape.session import checkpoint, run_concurrently
from hubscape.sources.outputs import Output

log = logging.getLogger(__name__)

TIME_LIMITS_MINUTES = (5, 10, 15)

# Minimum cophenetic correlation for rating a tree's distance preservation as very good or fair.
VERY_GOOD_CPCC = 0.8
FAIR_CPCC = 0.6


def assign_hubs(
    points: DataFrame, by: Sequence[str], id_column: str, limit_km: float
) -> DataFrame:
    """Add ``hub_id`` (the minimum id in the hub) and ``hub_stores`` (the hub size) to checkpointed points."""
    tree = complete_linkage(distinct_sites(points, by, id_column), by, limit_km)
    hub_sizes = tree.filter("parent is null").selectExpr(
        *by, "hub", "own_size as hub_stores"
    )
    hubs = lookup_join(
        tree.select(*by, *POINT, "hub"), hub_sizes, [*by, "hub"]
    ).withColumnRenamed("hub", "hub_id")
    return lookup_join(points, hubs, [*by, *POINT]).select(
        *points.columns, "hub_id", "hub_stores"
    )


def build_store_linkage_tree(
    stores: DataFrame,
    by: Sequence[str],
    limit_km: float = math.inf,
    full_tree: bool = False,
) -> DataFrame:
    """Build the complete-linkage tree of the geocoded stores, with one row per distinct point."""
    return complete_linkage(
        distinct_sites(stores.filter("lat is not null"), by, "entry_id"),
        by,
        limit_km,
        full_tree,
    )


def hub_centres(tree: DataFrame, *by: str) -> DataFrame:
    """Return the number of ``stores`` and their mean coordinates for each ``hub`` in a tree."""
    mean_coords = (
        F.expr(f"sum(copies * {axis}) / sum(copies) as {axis}") for axis in POINT
    )
    return tree.groupBy(*by, "hub").agg(F.sum("copies").alias("stores"), *mean_coords)


def store_hub_assignment(
    spark: SparkSession, data_dir: str, travel: TravelModel = TravelModel()
) -> DataFrame:
    """Assign every geocoded store to a hub, using complete linkage cut at the robot's distance limit."""
    return assign_hubs(
        located_stores(spark, data_dir, "store_name"), [], "entry_id", travel.limit_km
    )


def store_hub_placement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    travel: TravelModel = TravelModel(),
) -> DataFrame:
    """Place hubs whose stores are all within the time limit of each other, with each hub's centroid and convex hull.

    ``travel`` holds the delivery time limit, the robot's speed and the detour and delay factors.
    """
    stores = checkpoint(store_hub_assignment(spark, data_dir, travel))
    hubs = checkpoint(areas_with_hulls(stores, "hub_id"))
    output = Output(spark, output_dir)
    run_concurrently(
        spark,
        lambda: output["hub_stores"].write_json(stores),
        lambda: output["store_hubs"].write_json(hubs),
        lambda: log_map_centre("stores", stores),
        lambda: log.info(
            "%d hubs at a limit of %.3f km (%s)", hubs.count(), travel.limit_km, travel
        ),
    )
    return hubs


def hub_count_by_time_limit(
    spark: SparkSession,
    data_dir: str,
    travel: TravelModel = TravelModel(),
    time_limits: Sequence[int] = TIME_LIMITS_MINUTES,
) -> DataFrame:
    """Summarise the number and size of hubs for each delivery time limit, given in minutes.

    Stores are clustered once, up to the largest limit; results for smaller limits are derived from the same tree.
    """
    limits_km = {
        minutes: replace(travel, minutes=minutes).limit_km for minutes in time_limits
    }

    def build_summary(minutes: int, limit_km: float):
        is_merged = f"height_km <= {limit_km!r}d"
        return F.expr(f"""struct(
            {minutes} as minutes,
            {limit_km!r}d as limit_km,
            count(*) - count_if({is_merged}) as hubs,
            count_if(copies = 1) - count_if({is_merged} and own_size = 1)
                - count_if({is_merged} and joint_size - own_size = 1) as single_store_hubs,
            coalesce(max(if({is_merged}, joint_size, copies)), 0) as largest_hub,
            coalesce(max(if({is_merged}, height_km, 0)), 0) as max_diameter_km
        )""")

    tree = build_store_linkage_tree(
        store_points(spark, data_dir), [], max(limits_km.values())
    )
    return tree.agg(
        F.array(*(build_summary(*limit) for limit in limits_km.items())).alias("rows")
    ).select(F.inline("rows"))


def store_merge_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each district's full complete-linkage tree, which can be cut at any limit to obtain hubs."""
    tree = build_store_linkage_tree(store_points(spark, data_dir), ["district"])
    return tree.filter("parent is not null").selectExpr(
        "district",
        "parent as low_id",
        "site as high_id",
        "height_km",
        "joint_size as stores",
    )


def store_hub_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    travel: TravelModel = TravelModel(),
    summation: str = EXACT,
) -> DataFrame:
    """Cluster each district's stores and report the cophenetic correlation and hub diameter violations.

    Diameters are computed from store coordinates, independently of the tree's merge heights. The correlation
    evaluates every pair of stores; ``summation='multilevel'`` approximates it to eleven digits in near-linear time.
    """
    tree = build_store_linkage_tree(
        store_points(spark, data_dir), ["district"], travel.limit_km, full_tree=True
    )

    def write_hub_metrics() -> DataFrame:
        diameters = group_diameters(tree, ["district", "hub"], "site").drop("points")
        hubs = (
            hub_centres(tree, "district")
            .join(diameters, ["district", "hub"])
            .withColumnRenamed("hub", "hub_id")
        )
        return Output(spark, output_dir)["evaluated_hubs"].write_table(hubs)

    def compute_correlations() -> DataFrame:
        return checkpoint(
            cophenetic_correlation(tree, ["district"], summation=summation)
        )

    hubs, correlations = run_concurrently(
        spark, write_hub_metrics, compute_correlations
    )
    max_diameter_km = hubs.agg(F.max("diameter_km")).first()[0] or 0.0
    log.info(
        "limit %.4f km, largest hub diameter %.4f km", travel.limit_km, max_diameter_km
    )
    cpcc = F.col("cpcc")
    rating = (
        F.when(cpcc >= VERY_GOOD_CPCC, "very_good")
        .when(cpcc >= FAIR_CPCC, "fair")
        .when(cpcc.isNotNull(), "low")
    )
    return (
        hubs.groupBy("district")
        .agg(
            F.sum("stores").alias("stores"),
            F.count("*").alias("hubs"),
            F.max("diameter_km").alias("max_diameter_km"),
            F.count_if(F.col("diameter_km") > travel.limit_km).alias("violations"),
        )
        .join(correlations, "district")
        .withColumn("verdict", rating)
    )


def cophenetic_corr_approx(
    spark: SparkSession, data_dir: str, leaves: int = COARSE_LEAVES
) -> DataFrame:
    """Estimate each district's cophenetic correlation from the top levels of its exact linkage tree.

    The full tree is built, then coarsened to ``leaves`` leaves, so only their pairs are evaluated. More leaves improve
    the estimate, which is exact once ``leaves`` reaches the number of distinct points in the district.
    """
    if leaves < 2:
        raise ValueError(f"leaves must be at least 2, not {leaves}")
    tree = build_store_linkage_tree(store_points(spark, data_dir), ["district"])
    return (
        tree.filter("parent is null")
        .selectExpr(
            "district",
            "own_size as stores",
            "decimal(own_size) * (own_size - 1) div 2 as total_pairs",
        )
        .join(
            cophenetic_correlation(
                checkpoint(coarsen_tree(tree, ["district"], leaves)), ["district"]
            ),
            "district",
        )
        .withColumnRenamed("cpcc", "cpcc_estimate")
    )
