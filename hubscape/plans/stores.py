"""Geocoded stores: map export, reachability and neighbourhood trading areas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.geo import TravelModel
from hubscape.functions.maps import outline_shape
from hubscape.functions.text import address_prefix_by_space
from hubscape.operators.geometry import POINT
from hubscape.operators.groups import lookup_join, with_group_totals
from hubscape.operators.hulls import compute_group_hulls
from hubscape.operators.nearest import group_diameters
from hubscape.operators.reach import assign_connected_zones, pairs_within
from hubscape.operators.tiles import distinct_sites
from hubscape.plans.geocoding import address_points, with_points
from hubscape.plans.reporting import log_map_centre
from hubscape.session import checkpoint
from hubscape.sources.outputs import Output
from hubscape.sources.tables import read_table

DONG_KEY = ("district", "dong")


def store_points(
    spark: SparkSession, data_dir: str, points: DataFrame | None = None
) -> DataFrame:
    """Return every directory entry with its cleaned address, district, dong and coordinates (null if unknown).

    Pass precomputed address coordinates as ``points`` to avoid parsing the geocoder response log.
    """
    stores = read_table(
        spark, data_dir, "store_directory", required=["store_name", "address"]
    )
    points = address_points(spark, data_dir) if points is None else points
    geocoded = with_points(stores, address_prefix_by_space("address"), points)
    return geocoded.select("entry_id", "store_name", "clean_address", *DONG_KEY, *POINT)


def located_stores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Checkpoint the geocoded entries, keeping ``entry_id``, the given columns and the coordinates."""
    return checkpoint(
        store_points(spark, data_dir)
        .filter("lat is not null")
        .select("entry_id", *columns, *POINT)
    )


def areas_with_hulls(stores: DataFrame, *by: str, list_flat: bool = True) -> DataFrame:
    """Compute the store count, mean coordinates and convex ``hull`` for each group of checkpointed stores."""
    aggregates = [
        F.count("*").alias("stores"),
        *(F.avg(axis).alias(axis) for axis in POINT),
    ]
    return compute_group_hulls(stores, by, "entry_id", aggregates, list_flat=list_flat)


def store_map_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Geocode store addresses, export matched stores as map markers and write unmatched ones to a separate table."""
    stores = checkpoint(store_points(spark, data_dir))
    geocoded = stores.filter("lat is not null")
    output = Output(spark, output_dir)
    output["unlocated_stores"].write_table(stores.filter("lat is null").drop(*POINT))
    if log_map_centre("stores", geocoded):
        output["store_markers"].write_json(geocoded.select("store_name", *POINT))
    return geocoded


def store_pairs_within_reach(
    spark: SparkSession, data_dir: str, travel: TravelModel = TravelModel()
) -> DataFrame:
    """Find all pairs of stores that a robot can travel between within the delivery time limit."""
    pairs = pairs_within(located_stores(spark, data_dir), "entry_id", travel.limit_km)
    pairs_with_minutes = pairs.withColumn(
        "minutes", travel.trip_minutes(F.col("distance_km"))
    )
    return pairs_with_minutes.withColumnsRenamed({"id_a": "entry_a", "id_b": "entry_b"})


def store_reach_zones(
    spark: SparkSession, data_dir: str, travel: TravelModel = TravelModel()
) -> DataFrame:
    """Group stores into service zones: the connected components formed by trips within the time limit."""
    stores = located_stores(spark, data_dir)
    zones = checkpoint(
        assign_connected_zones(
            checkpoint(distinct_sites(stores, [], "entry_id")), travel.limit_km
        )
    )
    zones = with_group_totals(zones, ["zone"], zone_stores=F.sum("copies"))
    return lookup_join(stores, zones, POINT).selectExpr(
        "entry_id", "zone as zone_id", "zone_stores"
    )


def dong_store_hulls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the trading area of every neighbourhood: store count, centroid and convex hull."""
    areas = areas_with_hulls(located_stores(spark, data_dir, *DONG_KEY), *DONG_KEY)
    areas = checkpoint(areas.withColumn("shape", outline_shape("hull")))
    Output(spark, output_dir)["dong_outlines"].write_json(areas)
    return areas


def dong_reach_check(
    spark: SparkSession, data_dir: str, travel: TravelModel = TravelModel()
) -> DataFrame:
    """Check whether one hub per neighbourhood would meet the time limit, based on the diameter of its stores."""
    diameter = F.col("diameter_km")
    dongs = group_diameters(
        store_points(spark, data_dir).filter("lat is not null"), DONG_KEY, "entry_id"
    ).select(
        *DONG_KEY,
        F.col("points").alias("stores"),
        diameter,
        travel.trip_minutes(diameter).alias("diameter_minutes"),
        (diameter > travel.limit_km).alias("violates"),
    )
    return with_group_totals(
        checkpoint(dongs),
        ["district"],
        district_violations=F.count_if("violates"),
        district_max_km=F.max(diameter),
    )
