"""Delivery coverage analysis that combines store, housing and demand data to prioritise launch areas."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.geo import TravelModel
from hubscape.functions.text import extract_district
from hubscape.operators.geometry import POINT
from hubscape.operators.groups import lookup_join, with_group_totals
from hubscape.operators.nearest import group_diameters, nearest_on_globe
from hubscape.operators.reach import count_within
from hubscape.operators.tiles import distinct_sites
from hubscape.plans.footfall import footfall_trend
from hubscape.plans.geocoding import address_points
from hubscape.plans.housing import complex_points, with_integer_households
from hubscape.plans.mart import demand_mart
from hubscape.plans.orders import orders_hourly
from hubscape.plans.stations import COMPLEX_COLUMNS, assign_stations
from hubscape.plans.store_hubs import hub_centres, build_store_linkage_tree
from hubscape.plans.stores import DONG_KEY, store_points
from hubscape.session import checkpoint, run_concurrently
from hubscape.sources.tables import read_table

ALL_DISTRICTS = "all districts"


def district_map_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroids of geocoded stores and of geocoded housing, per district and overall."""
    points = checkpoint(address_points(spark, data_dir))
    stores = store_points(spark, data_dir, points).selectExpr(
        "'store' as layer", "district", *POINT
    )
    housing = complex_points(spark, data_dir, points).selectExpr(
        "'apartment' as layer", "district", *POINT
    )
    return (
        stores.union(housing)
        .filter("lat is not null")
        .groupingSets([["layer", "district"], ["layer"]], "layer", "district")
        .agg(
            F.count("*").alias("points"),
            *(F.avg(axis).alias(f"centre_{axis}") for axis in POINT),
        )
        .fillna({"district": ALL_DISTRICTS})
    )


def apartment_nearest_hub(
    spark: SparkSession, data_dir: str, travel: TravelModel = TravelModel()
) -> DataFrame:
    """Find each housing complex's nearest store hub, with no distance limit, and the robot's travel time from it."""
    points = checkpoint(address_points(spark, data_dir))
    tree = build_store_linkage_tree(
        store_points(spark, data_dir, points), [], travel.limit_km
    )
    hubs = hub_centres(tree).selectExpr("hub as target", *POINT)
    complexes = complex_points(spark, data_dir, points).selectExpr(
        "complex_id as probe", "households", *POINT
    )
    return (
        nearest_on_globe(complexes, hubs)
        .selectExpr(
            "probe as complex_id", "households", "target as hub_id", "distance_km"
        )
        .withColumn("minutes", travel.trip_minutes(F.col("distance_km")))
        .withColumn(
            "in_reach", F.coalesce(F.col("minutes") <= travel.minutes, F.lit(False))
        )
    )


def household_store_coverage(
    spark: SparkSession, data_dir: str, travel: TravelModel = TravelModel()
) -> DataFrame:
    """Compute the percentage of each neighbourhood's households with a store within the robot's range."""
    points = checkpoint(address_points(spark, data_dir))
    homes = distinct_sites(
        complex_points(spark, data_dir, points),
        DONG_KEY,
        "complex_id",
        households=F.sum("households"),
    )
    stores = distinct_sites(
        store_points(spark, data_dir, points).filter("lat is not null"), [], "entry_id"
    )
    homes, stores = run_concurrently(
        spark, lambda: checkpoint(homes), lambda: checkpoint(stores)
    )
    return (
        homes.join(count_within(homes, stores, travel.limit_km), "site", "left")
        .groupBy(*DONG_KEY)
        .agg(
            F.sum("copies").alias("complexes"),
            F.sum("households").alias("households"),
            F.expr("sum(if(reached > 0, copies, 0)) as covered_complexes"),
            F.expr("sum(if(reached > 0, households, 0)) as covered_households"),
            F.expr(
                "try_divide(100d * sum(if(reached > 0, households, 0)), sum(households)) as covered_pct"
            ),
            F.expr(
                "sum(double(copies) * coalesce(reached, 0)) / sum(copies) as mean_stores"
            ),
        )
    )


def station_reach_check(
    spark: SparkSession, data_dir: str, travel: TravelModel = TravelModel()
) -> DataFrame:
    """Check each station's cluster diameter against the delivery range, which k-means does not enforce."""
    members = assign_stations(
        complex_points(spark, data_dir).select(*COMPLEX_COLUMNS)
    ).filter("kept")
    diameter = F.col("diameter_km")
    return (
        group_diameters(members, ["hub_id", *DONG_KEY], "complex_id")
        .withColumnRenamed("points", "complexes")
        .withColumns(
            {
                "diameter_minutes": travel.trip_minutes(diameter),
                "violates": diameter > travel.limit_km,
            }
        )
    )


def district_demand_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's orders with its stores, households and footfall growth to prioritise launch areas.

    The four sources are unioned and aggregated once, avoiding outer joins.
    """
    district = extract_district("address").alias("district")
    sources = [
        orders_hourly(spark, data_dir).select("district", "demand"),
        read_table(spark, data_dir, "store_directory").select(
            district, F.lit(1).alias("stores")
        ),
        with_integer_households(
            read_table(spark, data_dir, "apartment_complexes")
        ).select(district, "households"),
        footfall_trend(spark, data_dir).select("district", "growth_pct"),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            sources,
        )
        .groupBy("district")
        .agg(
            *(F.sum(name).alias(name) for name in ("demand", "stores", "households")),
            F.max("growth_pct").alias("footfall_growth_pct"),
        )
        .withColumns(
            {
                "orders_per_store": F.try_divide("demand", "stores"),
                "orders_per_household": F.try_divide("demand", "households"),
            }
        )
    )


def dong_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each neighbourhood station's orders by hour of day, allocating district demand by household share."""
    dongs = checkpoint(
        complex_points(spark, data_dir)
        .groupBy(*DONG_KEY)
        .agg(F.sum("households").alias("households"))
    )
    households = with_group_totals(
        dongs, ["district"], district_households=F.sum("households")
    )
    means = (
        demand_mart(spark, data_dir)
        .groupBy("district", "order_hour")
        .agg(F.avg("demand").alias("district_mean"))
    )
    return lookup_join(households, means, ["district"]).selectExpr(
        *DONG_KEY,
        "order_hour",
        "households",
        "try_divide(households, district_households) as share",
        "district_mean",
        "share * district_mean as expected_orders",
    )
