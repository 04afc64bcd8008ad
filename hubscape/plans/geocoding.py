"""Geocoding jobs: parse geocoder responses, maintain the address cache and report unresolved addresses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.parsing import parse_number
from hubscape.functions.text import (
    address_prefix_by_space,
    address_prefix_by_word,
    extract_district,
    extract_dong,
)
from hubscape.operators.groups import evaluate_once, lookup_join, top_rows
from hubscape.session import checkpoint
from hubscape.sources.outputs import Output, reusable_output
from hubscape.sources.tables import read_for_parsing, read_table
from hubscape.sources.upserts import UpsertTable

FIRST_CACHE_BEFORE = "2025-11-01 00:00"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace ``reply_body`` with ``status``, the ``candidates`` count and the first candidate's coordinates.

    The status is ``unreadable`` unless the body is a single complete JSON object, ``no_match`` if there are no
    candidates, ``bad_point`` if the coordinates are non-numeric or out of range, and ``ok`` otherwise.
    """
    # Spark's JSON parsers stop after the first value, so append a sentinel that they only reach if the body is
    # complete. The sentinel is a hash of the body, which prevents the body from spoofing it.
    body = F.when(F.col("reply_body").rlike(r"\A\s*\{"), F.col("reply_body"))
    with_marker = evaluate_once(
        replies, reply_body=body, marker=F.xxhash64("reply_body").cast("string")
    )
    envelope = F.concat(
        F.lit("["), "reply_body", F.lit(',{"end":"'), "marker", F.lit('"}]')
    )
    parsed = evaluate_once(with_marker, tree=F.try_parse_json(envelope))
    variant_fields = F.struct(
        F.try_variant_get("tree", "$[1].end", "string").alias("end"),
        F.array_size(
            F.try_variant_get("tree", "$[0].addresses", "array<variant>")
        ).alias("entries"),
        *(
            F.try_variant_get("tree", f"$[0].addresses[0].{axis}", "string").alias(axis)
            for axis in "yx"
        ),
    )
    # The variant parser is faster but rejects objects with duplicate keys, so fall back to from_json.
    entries = F.from_json("reply_body", "addresses array<string>", _STRICT_JSON)[
        "addresses"
    ]
    fallback_fields = F.struct(
        F.get(F.from_json(envelope, "array<struct<end:string>>", _STRICT_JSON), 1)[
            "end"
        ].alias("end"),
        F.array_size(entries).alias("entries"),
        *(
            F.from_json(F.get(entries, 0), "y string, x string", _STRICT_JSON)[
                axis
            ].alias(axis)
            for axis in "yx"
        ),
    )
    fields = parsed.select(
        "*",
        F.inline(
            F.array(F.when(F.isnull("tree"), fallback_fields).otherwise(variant_fields))
        ),
    )
    status = """
        case
            when `end` is distinct from marker then 'unreadable'
            when entries is null or entries = 0 then 'no_match'
            when abs(y) <= 90 and abs(x) <= 180 then 'ok'
            else 'bad_point'
        end as status
    """
    return evaluate_once(fields, y=parse_number("y"), x=parse_number("x")).selectExpr(
        *(name for name in replies.columns if name != "reply_body"),
        status,
        "if(status = 'unreadable', null, coalesce(entries, 0)) as candidates",
        "if(status = 'ok', y, null) as lat",
        "if(status = 'ok', x, null) as lon",
    )


def latest_points(parsed: DataFrame) -> DataFrame:
    """Return the latest successful reply for each ``query_text``, ignoring any later failures."""
    successful = parsed.filter("status = 'ok'").select(
        "query_text", "fetched_at", "request_id", "lat", "lon"
    )
    return top_rows(
        successful, ["query_text"], [F.desc("fetched_at"), F.desc("request_id")]
    )


def address_history(parsed: DataFrame) -> DataFrame:
    """Aggregate attempts, failures, last status and latest coordinates per ``query_text``. Supports streaming."""
    return (
        parsed.groupBy("query_text")
        .agg(
            F.count("*").alias("attempts"),
            F.expr("count_if(status != 'ok') as failures"),
            F.expr("max(struct(fetched_at, request_id, status)) as last"),
            F.expr(
                "max(if(status = 'ok', struct(fetched_at, request_id, lat, lon), null)) as last_ok"
            ),
        )
        .selectExpr(
            "query_text",
            "attempts",
            "failures",
            "last.status as last_status",
            "last_ok.lat",
            "last_ok.lon",
        )
    )


def with_points(df: DataFrame, clean_address: Column, points: DataFrame) -> DataFrame:
    """Replace ``address`` with ``clean_address``, ``district``, ``dong`` and coordinates (null if unknown).

    ``points`` must have one row per ``query_text``, like :func:`address_points` or the stored address cache.
    """
    address_columns = {
        "clean_address": clean_address,
        "district": extract_district("address"),
        "dong": extract_dong("address"),
    }
    lookup = points.selectExpr("query_text as clean_address", "lat", "lon")
    return lookup_join(
        df.withColumns(address_columns).drop("address"),
        lookup,
        ["clean_address"],
        "left",
    )


def geocode_reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw geocoder replies into coordinates and classify failures."""
    return parse_replies(read_for_parsing(spark, data_dir, "geocode_replies"))


def address_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates from the latest successful reply for each resolved address."""
    if cached_output := reusable_output(spark, "address_cache"):
        return address_cache(cached_output).read().drop("fetched_at", "action")
    return latest_points(geocode_reply_parse(spark, data_dir)).drop("fetched_at")


def address_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip floor and unit details from store and housing addresses using both rules; extract district and dong."""

    def read_addresses(source: str, table: str, key: str) -> DataFrame:
        return read_table(spark, data_dir, table).selectExpr(
            f"'{source}' as source", f"{key} as source_id", "address"
        )

    stores = read_addresses("store", "store_directory", "entry_id")
    return stores.union(
        read_addresses("apartment", "apartment_complexes", "complex_id")
    ).select(
        "source",
        "source_id",
        address_prefix_by_space("address").alias("by_space"),
        address_prefix_by_word("address").alias("by_word"),
        extract_district("address").alias("district"),
        extract_dong("address").alias("dong"),
    )


def cleaned_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned addresses to geocode, with their row counts per source."""
    return (
        address_cleaning(spark, data_dir)
        .filter("by_space is not null")
        .groupBy(
            "source", F.expr("if(source = 'store', by_space, by_word) as clean_address")
        )
        .agg(F.count("*").alias("affected_rows"))
    )


def geocode_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cleaned addresses without coordinates, with the reason, as the backlog for the next geocoding run."""
    addresses = cleaned_addresses(spark, data_dir)
    history = address_history(geocode_reply_parse(spark, data_dir)).withColumnRenamed(
        "query_text", "clean_address"
    )
    return (
        addresses.join(history, "clean_address", "left")
        .filter("lat is null")
        .fillna({"attempts": 0, "last_status": "never_asked"})
        .selectExpr(*addresses.columns, "attempts", "last_status as reason")
    )


def address_cache(output: Output) -> UpsertTable:
    """Return the address-to-coordinate cache table maintained by :func:`merge_replies`."""
    schema = "query_text string, fetched_at timestamp_ntz, request_id bigint, lat double, lon double, action string"
    return UpsertTable(output["address_cache"], schema, ["query_text"])


def merge_replies(cache: UpsertTable, replies: DataFrame, label: str) -> None:
    """Upsert replies that are newer than their cache entry, recording the change type in ``action``."""
    latest = checkpoint(latest_points(parse_replies(replies)))
    existing = cache.read(matching=latest.select("query_text"))
    existing = existing.select(
        "query_text", F.struct("fetched_at", "request_id", "lat", "lon").alias("old")
    )
    has_moved = F.expr("lat != old.lat or lon != old.lon")
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(has_moved, "moved")
        .otherwise("confirmed")
    )
    is_newer = (
        "old is null or (fetched_at, request_id) > (old.fetched_at, old.request_id)"
    )
    updates = latest.join(existing, "query_text", "left").filter(is_newer)
    cache.merge(updates.withColumn("action", action).drop("old"), label)


def geocode_cache_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_cache_before: str = FIRST_CACHE_BEFORE,
) -> DataFrame:
    """Initialize the address cache from replies fetched before ``first_cache_before``, then upsert the rest.

    If the cache already exists, all replies are merged to pick up late-arriving ones from before the cutoff.
    """
    replies = read_for_parsing(spark, data_dir, "geocode_replies")
    is_before_cutoff = F.col("fetched_at") < F.lit(first_cache_before).cast(
        "timestamp_ntz"
    )
    cache = address_cache(Output(spark, output_dir))
    if cache.applied("first"):
        pending = replies
    else:
        initial_points = latest_points(parse_replies(replies.filter(is_before_cutoff)))
        cache.merge(initial_points.withColumn("action", F.lit("kept")), "first")
        pending = replies.filter(~is_before_cutoff.eqNullSafe(True))
    count, id_checksum = replies.agg(
        F.count("*"), F.hex(F.bit_xor(F.xxhash64("request_id")))
    ).first()
    if not cache.applied(label := f"replies-{count}-{id_checksum}"):
        merge_replies(cache, pending, label)
    return cache.read().drop("fetched_at")
