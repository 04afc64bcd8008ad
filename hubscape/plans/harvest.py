"""Build each search area's store list from crawled listings and cluster the stores into hubs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.encodings import UTF8
from hubscape.functions.geo import TravelModel
from hubscape.functions.text import (
    address_prefix_by_space,
    empty_to_null,
    trim_white_space,
)
from hubscape.operators.geometry import POINT
from hubscape.operators.groups import evaluate_once, lookup_join
from hubscape.operators.linkage import complete_linkage
from hubscape.operators.tiles import distinct_sites
from hubscape.plans.geocoding import address_points, with_points
from hubscape.plans.reporting import log_preview
from hubscape.session import checkpoint, run_concurrently
from hubscape.sources import filesystem
from hubscape.sources.csv_format import read_csv
from hubscape.sources.outputs import Output
from hubscape.sources.tables import read_table

STORE_PAGES = "https://stores.example/mobile/#/"
STORE_NAME_KEY = ("search_area", "store_name")
HARVEST_COLUMNS = (
    "listing_id",
    "search_area",
    "category",
    "store_name",
    "address",
    "url",
)
HARVEST_SCHEMA = "listing_id bigint, search_area string, category string, store_name string, address string, url string"

ALL_CATEGORIES = "all categories"

# Sketches keep 2**15 hashes: exact up to that many values, with a standard error of 0.6% beyond.
_SKETCH_BITS = 15


def validate_listings(listings: DataFrame, categories: DataFrame) -> DataFrame:
    """Trim names and addresses, and add ``crawl_rank``, ``url`` and ``fault`` (the first validation error, if any).

    Supports streaming ``listings``.
    """
    error_expr = """
        case
            when search_area is null or search_area = '' then 'no_area'
            when crawl_rank is null then 'unknown_category'
            when store_name is null then 'no_name'
            when store_id is null or store_id = 0 then 'no_id'
            when address is null then 'no_address'
            when not contains(address, search_area) then 'outside_area'
        end
    """
    trimmed = {
        name: empty_to_null(trim_white_space(name))
        for name in ("store_name", "address")
    }
    ranked = evaluate_once(listings, **trimmed).join(categories, "category", "left")
    return ranked.withColumns(
        {
            "url": F.concat(F.lit(STORE_PAGES), "store_id", F.lit("/")),
            "fault": F.expr(error_expr),
        }
    )


def filter_valid_listings(validated: DataFrame) -> DataFrame:
    """Return the listings that passed validation, with ``HARVEST_COLUMNS`` and ``crawl_rank``."""
    return validated.filter("fault is null").select(*HARVEST_COLUMNS, "crawl_rank")


def min_crawl_ranks(listings: DataFrame) -> DataFrame:
    """Return ``first_rank``, the minimum crawl rank of the valid ``listings`` per search area and store name."""
    return listings.groupBy(*STORE_NAME_KEY).agg(
        F.min("crawl_rank").alias("first_rank")
    )


def keep_first_category(listings: DataFrame) -> DataFrame:
    """Keep the valid listings in each store name's first crawled category, including duplicates within it."""
    ranked = lookup_join(listings, min_crawl_ranks(listings), STORE_NAME_KEY)
    return ranked.filter("crawl_rank <= first_rank").select(*listings.columns)


def _read_validated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    categories = read_table(spark, data_dir, "crawl_categories")
    return validate_listings(read_table(spark, data_dir, "crawl_listings"), categories)


def store_harvest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search_area: str | None = None,
) -> DataFrame:
    """Build store lists from crawled listings, keeping only in-area addresses and each name's first category.

    Categories are written to CSV sequentially, in crawl order. An interrupted run resumes after the last written
    category; any other run starts an empty list, which :func:`read_harvest` reads from then on.
    """
    validated = _read_validated_listings(spark, data_dir)
    if search_area is not None:
        validated = validated.filter(F.col("search_area") == search_area)
    with Output(spark, output_dir)["harvest"].resumable_run(
        data_dir, search_area
    ) as run:
        selected = keep_first_category(filter_valid_listings(validated)).hint(
            "rebalance", "crawl_rank"
        )
        stores = run["kept"].reuse_or_build(
            lambda: selected, partition_by=["crawl_rank"]
        )

        def write_categories() -> None:
            for rank in stores.agg(F.sort_array(F.collect_set("crawl_rank"))).first()[
                0
            ]:
                category_output = run["stores"][f"rank-{rank:02d}"]
                if not category_output.exists():
                    category_output.write_csv(
                        stores.filter(f"crawl_rank = {rank}").select(*HARVEST_COLUMNS),
                        UTF8,
                    )

        def write_reports() -> None:
            without_id = validated.filter("fault = 'no_id'").select(
                "listing_id", *STORE_NAME_KEY, "category"
            )
            log_preview(
                "listings without a store id",
                run["without_id"].write_table(without_id),
                ["listing_id"],
            )
            name_counts = stores.groupBy("search_area").agg(
                F.count_distinct("store_name").alias("distinct_names")
            )
            log_preview(
                "names kept per search area",
                run["names_kept"].write_table(name_counts),
                ["search_area"],
            )

        run_concurrently(spark, write_categories, write_reports)
    return stores.select(*HARVEST_COLUMNS)


def read_harvest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the categories written so far by the latest :func:`store_harvest` run."""
    stores = Output(spark, output_dir)["harvest"].latest_run()["stores"]
    categories = [stores[name] for name in filesystem.child_names(spark, stores.path)]
    return read_csv(
        spark,
        [category.current() for category in categories if category.exists()],
        HARVEST_SCHEMA,
    )


def harvest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all crawled listings by search area and outcome (kept, or the rejection reason)."""
    validated = _read_validated_listings(spark, data_dir)
    outcome = (
        "if(crawl_rank > first_rank, 'seen_before', coalesce(fault, 'kept')) as outcome"
    )
    listing_counts = validated.groupBy(*STORE_NAME_KEY, "crawl_rank", "fault").count()
    # After pre-aggregation a name has at most one row per category and error, so window partitions stay small.
    first_rank = "min(if(fault is null, crawl_rank, null)) over (partition by search_area, store_name) as first_rank"
    return (
        listing_counts.selectExpr("*", first_rank)
        .groupBy(F.expr("coalesce(search_area, '') as search_area"), F.expr(outcome))
        .agg(
            F.sum("count").alias("listings"),
            F.count_distinct("store_name").alias("distinct_names"),
        )
    )


def distinct_stores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct store names and ids crawled, per category and overall.

    Theta sketches retain the smallest hashes, so estimates are unaffected by duplicates or row order.
    """
    columns = {
        "names": empty_to_null(trim_white_space("store_name")),
        "ids": F.nullifzero("store_id"),
    }
    by_category = checkpoint(
        read_table(spark, data_dir, "crawl_listings")
        .join(read_table(spark, data_dir, "crawl_categories"), "category", "left_semi")
        .groupBy("category")
        .agg(
            F.count("*").alias("listings"),
            *(
                F.theta_sketch_agg(column, _SKETCH_BITS).alias(name)
                for name, column in columns.items()
            ),
        )
    )
    sketch_unions = (F.theta_union_agg(name, _SKETCH_BITS) for name in columns)
    overall = by_category.agg(
        F.lit(ALL_CATEGORIES), F.zeroifnull(F.sum("listings")), *sketch_unions
    )
    estimates = (
        F.theta_sketch_estimate(name).alias(f"{name}_estimate") for name in columns
    )
    return by_category.union(overall).select("category", "listings", *estimates)


def area_hubs(geocoded: DataFrame, limit_km: float) -> DataFrame:
    """Cluster each search area's materialized, geocoded listings into hubs using complete linkage."""
    hub_key = ["search_area", "hub"]
    linkage = complete_linkage(
        distinct_sites(geocoded, ["search_area"], "listing_id"),
        ["search_area"],
        limit_km,
    )
    # A hub's last merge joins its two farthest members, so the maximum merge height is its diameter.
    return (
        lookup_join(
            geocoded,
            linkage.select(*hub_key, *POINT, "height_km"),
            ["search_area", *POINT],
        )
        .groupBy(*hub_key)
        .agg(
            F.count("*").alias("listings"),
            F.count_distinct("category").alias("categories"),
            *(F.avg(axis).alias(axis) for axis in POINT),
            F.zeroifnull(F.max("height_km")).alias("diameter_km"),
        )
        .withColumnRenamed("hub", "hub_id")
    )


def harvest_to_store_hubs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    travel: TravelModel = TravelModel(),
) -> DataFrame:
    """Run the store pipeline from raw crawl data to hubs for every search area. A restart skips completed stages."""
    output = Output(spark, output_dir)

    def build_store_list() -> DataFrame:
        return keep_first_category(
            filter_valid_listings(_read_validated_listings(spark, data_dir))
        )

    def geocode_listings(listings: DataFrame) -> DataFrame:
        points = address_points(spark, data_dir)
        return with_points(listings, address_prefix_by_space("address"), points).filter(
            "lat is not null"
        )

    with output["area_hub_stages"].resumable_run(data_dir) as stages:
        stores = stages["harvested"].reuse_or_build(build_store_list)
        geocoded = stages["located"].reuse_or_build(lambda: geocode_listings(stores))
        return output["area_hubs"].write_table(area_hubs(geocoded, travel.limit_km))
