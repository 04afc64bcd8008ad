"""Streaming updates to store lists and address coordinates from crawl results and geocoder replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hubscape.operators.groups import lookup_join
from hubscape.plans.geocoding import address_history, parse_replies
from hubscape.plans.harvest import (
    HARVEST_SCHEMA,
    STORE_NAME_KEY,
    min_crawl_ranks,
    validate_listings,
    filter_valid_listings,
)
from hubscape.sources.outputs import Output
from hubscape.sources.tables import read_table
from hubscape.sources.upserts import REMOVED, UpsertTable
from hubscape.streaming.runner import await_queries, replay_table, start_merge_query


def store_list_table(output: Output) -> UpsertTable:
    """Return the upsert table of store listings, deduplicated across categories."""
    return UpsertTable(
        output["live_stores"], f"{HARVEST_SCHEMA}, crawl_rank int", ["listing_id"]
    )


def addresses_table(output: Output) -> UpsertTable:
    """Return the upsert table of geocoding attempt counts and current coordinates per address."""
    schema = "query_text string, attempts bigint, failures bigint, last_status string, lat double, lon double"
    return UpsertTable(output["live_addresses"], schema, ["query_text"])


def start_store_list_query(
    listings: DataFrame,
    categories: DataFrame,
    output: Output,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that updates :func:`store_list_table` from a stream of crawled listings.

    The table is the only state: each micro-batch is compared with existing listings on the store name key, keeping
    those with the lowest crawl rank. Spark's state store would put all listings for a hot key in a single row.
    """
    table = store_list_table(output)

    def upsert_listings(incoming_df: DataFrame, label: str) -> None:
        existing_df = table.read(matching=incoming_df.select(*STORE_NAME_KEY))
        candidates_df = incoming_df.withColumn("is_stored", F.lit(False)).unionByName(
            existing_df.withColumn("is_stored", F.lit(True))
        )
        ranked_df = lookup_join(
            candidates_df, min_crawl_ranks(candidates_df), STORE_NAME_KEY
        )
        flagged_df = ranked_df.withColumn(REMOVED, F.expr("crawl_rank > first_rank"))
        # Write only changes: delete outranked existing listings and insert new ones with the lowest rank.
        table.merge(
            flagged_df.filter(f"{REMOVED} = is_stored").select(
                *incoming_df.columns, REMOVED
            ),
            label,
        )

    valid_listings = filter_valid_listings(validate_listings(listings, categories))
    return start_merge_query(
        valid_listings, upsert_listings, output["live_stores_progress"], interval
    )


def start_addresses_query(
    replies: DataFrame, output: Output, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates :func:`addresses_table` from a stream of geocoder replies."""
    history = address_history(parse_replies(replies))
    return start_merge_query(
        history,
        addresses_table(output).merge,
        output["live_addresses_progress"],
        interval,
    )


def store_harvest_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream crawl results into store lists; a late listing with a lower crawl rank replaces its duplicates."""
    output = Output(spark, output_dir)
    listings = replay_table(data_dir, "crawl_listings", output)
    await_queries(
        start_store_list_query(
            listings, read_table(spark, data_dir, "crawl_categories"), output
        )
    )
    return store_list_table(output).read().drop("crawl_rank")


def geocode_cache_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream geocoder replies into a table of current coordinates and failure counts per address."""
    output = Output(spark, output_dir)
    await_queries(
        start_addresses_query(replay_table(data_dir, "geocode_replies", output), output)
    )
    return addresses_table(output).read()
