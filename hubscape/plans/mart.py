"""Demand mart: hourly orders per district joined with hourly weather.

An area (province and district) has at most one mart row per calendar hour (up to 8,784 a year), regardless of
report volume. The analysis and model jobs rely on this bound for per-area processing.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.calendar import weekday_name
from hubscape.functions.encodings import UTF8
from hubscape.operators.groups import tasks_for
from hubscape.plans.orders import (
    AREA,
    AREA_HOUR,
    SECTOR,
    aggregate_hourly_orders,
    orders_hourly,
    aggregate_orders_with_rejects,
)
from hubscape.plans.reporting import log_preview
from hubscape.plans.weather import (
    PROVINCE_HOUR,
    WEATHER_MEASURES,
    hourly_weather,
    with_order_join_key,
    latest_readings,
    rejected_readings,
    weather_clean,
)
from hubscape.session import (
    checkpoint,
    checkpoint_as_table,
    release_checkpoints,
    run_concurrently,
)
from hubscape.sources.csv_format import read_csv
from hubscape.sources.filesystem import first_existing
from hubscape.sources.outputs import Output, reusable_output
from hubscape.sources.tables import read_optional_table, read_table
from hubscape.sources.upserts import REMOVED, UpsertTable

log = logging.getLogger(__name__)

# Mart columns as (name, type, CSV export header).
_MART_FIELDS = (
    ("order_date", "date", "날짜"),
    ("order_hour", "int", "시간"),
    ("weekday", "string", "요일"),
    ("temp_c", "double", "기온"),
    ("rain_mm", "double", "강수량"),
    ("snow_cm", "double", "적설"),
    ("province", "string", "시도"),
    ("district", "string", "시군구"),
    ("sector", "string", "업종"),
    ("demand", "bigint", "주문건수"),
)
MART_COLUMNS = tuple(name for name, _, _ in _MART_FIELDS)
MART_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type, _ in _MART_FIELDS)
MART_HEADER = tuple(header for _, _, header in _MART_FIELDS)

STUDY_DISTRICT = "누리솔구"


def join_weather(
    hourly_orders: DataFrame, weather: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join hourly orders with hourly weather to build mart rows, dropping hours without a reading.

    Spark broadcasts the weather table if it is small enough. Otherwise, including the hour in the join key
    keeps the shuffle from skewing.
    """
    return to_mart_schema(
        hourly_orders.join(with_order_join_key(weather), list(PROVINCE_HOUR)),
        *extra_columns,
    )


def to_mart_schema(hourly_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add weekday and sector to hourly demand and weather rows, and select the mart columns."""
    enriched = hourly_df.withColumns(
        {"weekday": weekday_name(F.weekday("order_date")), "sector": F.lit(SECTOR)}
    )
    return enriched.select(*MART_COLUMNS, *extra_columns)


def join_visibility(mart: DataFrame, visibility_log: DataFrame | None) -> DataFrame:
    """Add ``visibility_10m``, dropping hours without a reading. Return the mart unchanged if there is no log."""
    if visibility_log is None:
        return mart
    visibility = with_order_join_key(latest_readings(visibility_log, "visibility_10m"))
    return mart.join(visibility, list(PROVINCE_HOUR)).select(
        *mart.columns, "visibility_10m"
    )


def filter_district(df: DataFrame, district: str | None) -> DataFrame:
    """Filter to an exact match on ``district``, or return all rows if it is None."""
    return df if district is None else df.filter(F.col("district") == district)


def write_mart(mart: DataFrame, table: Output) -> DataFrame:
    """Write the mart partitioned by month and return the stored rows."""
    by_month = mart.withColumn("order_month", F.trunc("order_date", "month")).hint(
        "rebalance", "order_month"
    )
    return table.write_table(by_month, partition_by=["order_month"]).drop("order_month")


def read_mart(table: Output, date_range: tuple[date, date] | None = None) -> DataFrame:
    """Read the stored mart, optionally filtered to an inclusive ``date_range`` with partition pruning by month."""
    mart = table.read_table()
    if date_range:
        start, end = date_range
        mart = mart.filter(
            F.col("order_month").between(start.replace(day=1), end)
            & F.col("order_date").between(*date_range)
        )
    return mart.drop("order_month")


def demand_mart(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """Return the stored hourly demand mart if the session allows reuse, otherwise build it from the raw tables."""
    if stored := reusable_output(spark, "mart"):
        return filter_district(read_mart(stored["mart"]), district)
    return filter_district(
        join_weather(orders_hourly(spark, data_dir), weather_clean(spark, data_dir)),
        district,
    )


def demand_mart_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the hourly demand mart, and quarantine invalid order and weather rows."""
    readings = read_table(spark, data_dir, "weather_obs")
    output = Output(spark, output_dir)
    (hourly_orders, rejected), weather, _ = run_concurrently(
        spark,
        lambda: aggregate_orders_with_rejects(
            read_table(spark, data_dir, "delivery_orders")
        ),
        lambda: checkpoint(hourly_weather(readings)),
        lambda: output["weather_quarantine"].write_table(rejected_readings(readings)),
    )
    mart, _ = run_concurrently(
        spark,
        lambda: write_mart(join_weather(hourly_orders, weather), output["mart"]),
        lambda: output["order_quarantine"].write_table(rejected),
    )
    log_preview("demand mart", mart, AREA_HOUR)
    return mart


def demand_mart_visibility(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """Enrich the demand mart with hourly visibility, if the visibility table exists."""
    visibility_log = read_optional_table(spark, data_dir, "visibility_obs")
    return join_visibility(demand_mart(spark, data_dir, district), visibility_log)


def district_mart_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    district: str = STUDY_DISTRICT,
) -> DataFrame:
    """Export one district's mart as CSV with Korean headers, and return the rows read back from it."""
    mart = demand_mart(spark, data_dir, district)
    path = Output(spark, output_dir)["district_mart"].write_csv(
        mart.toDF(*MART_HEADER), UTF8
    )
    return read_mart_export(spark, path)


def read_mart_export(spark: SparkSession, *paths: str) -> DataFrame:
    """Read a CSV export of the mart from the first of ``paths`` that exists."""
    return read_csv(spark, [first_existing(spark, paths)], MART_SCHEMA)


def mart_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours and orders dropped per district because of missing weather or visibility readings."""

    def read_observed_hours(table: str, flag_column: str) -> DataFrame:
        readings = latest_readings(read_table(spark, data_dir, table))
        return with_order_join_key(readings).withColumn(flag_column, F.lit(True))

    no_weather = "has_weather is null"
    no_visibility = "has_weather and has_visibility is null"
    return (
        orders_hourly(spark, data_dir)
        .join(
            read_observed_hours("weather_obs", "has_weather"),
            list(PROVINCE_HOUR),
            "left",
        )
        .join(
            read_observed_hours("visibility_obs", "has_visibility"),
            list(PROVINCE_HOUR),
            "left",
        )
        .groupBy(*AREA)
        .agg(
            F.count("*").alias("order_hours"),
            F.sum("demand").alias("demand"),
            F.expr(f"count_if({no_weather}) as no_weather_hours"),
            F.expr(f"sum(if({no_weather}, demand, 0)) as no_weather_demand"),
            F.expr(f"count_if({no_visibility}) as no_visibility_hours"),
            F.expr(f"sum(if({no_visibility}, demand, 0)) as no_visibility_demand"),
            F.expr("count_if(has_weather and has_visibility) as kept_hours"),
        )
    )


def merged_mart_table(output: Output) -> UpsertTable:
    """Return the upsert table maintained by :func:`merge_load`. ``by_load`` holds each hour's demand per load."""
    schema = f"{MART_SCHEMA}, by_load array<struct<load: string, demand: bigint>>"
    return UpsertTable(output["merged_mart"], schema, AREA_HOUR, dated_by="order_date")


def merge_load(
    table: UpsertTable,
    source: DataFrame,
    load_id: str,
    fingerprint: str,
    date_range: Sequence[date],
) -> None:
    """Upsert a load's ``source`` rows, dated within ``date_range``, replacing its previous contribution.

    This is a no-op if the load was last applied with the same ``fingerprint``.
    """
    # Label format: <load_id>_<revision>_<start_date>_<end_date>_<fingerprint>.
    revisions = [
        label.split("_")[2:]
        for label in table.labels()
        if label.startswith(f"{load_id}_")
    ]
    *previous_dates, previous_fingerprint = revisions[0] if revisions else [None]
    if previous_fingerprint == fingerprint:
        log.info("load %s is already in the mart", load_id)
        return
    boundary_dates = [*date_range, *map(date.fromisoformat, previous_dates)]
    merge_range = (min(boundary_dates), max(boundary_dates))
    target = table.read(days=merge_range).select(
        *AREA_HOUR, F.struct(*WEATHER_MEASURES, "by_load").alias("old")
    )
    # Millions of target rows take so few bytes that Spark would otherwise broadcast them.
    num_partitions = tasks_for(source.count() + table.stored_rows(merge_range))
    source, target = (
        df.repartition(num_partitions, *AREA_HOUR) for df in (source, target)
    )
    other_loads = F.filter(
        F.coalesce("old.by_load", F.array()), lambda entry: entry["load"] != load_id
    )
    current_load = F.when(
        F.isnotnull("demand"), F.struct(F.lit(load_id).alias("load"), "demand")
    )
    changes = (
        source.join(
            target.hint("merge"), list(AREA_HOUR), "full" if revisions else "left"
        )
        .filter(F.isnotnull("demand") | F.array_contains("old.by_load.load", load_id))
        .withColumn(
            "by_load",
            F.sort_array(F.array_compact(F.array_append(other_loads, current_load))),
        )
        .withColumn(
            "demand",
            F.expr("aggregate(by_load, 0L, (total, part) -> total + part.demand)"),
        )
        .withColumn(REMOVED, F.size("by_load") == 0)
        .withColumns(
            {
                name: F.expr(f"if(sector is null, old.{name}, {name})")
                for name in WEATHER_MEASURES
            }
        )
    )
    table.merge(
        to_mart_schema(changes, "by_load", REMOVED),
        f"{load_id}_{len(revisions) + 1}_{date_range[0]}_{date_range[1]}_{fingerprint}",
    )


def read_merged_mart(output: Output) -> DataFrame:
    """Read the merged mart with each hour's number of ``loads``, ``first_demand`` and ``last_load``."""
    mart = merged_mart_table(output).read()
    return mart.selectExpr(
        *MART_COLUMNS,
        "size(by_load) as loads",
        "by_load[0].demand as first_demand",
        "element_at(by_load, -1).load as last_load",
    )


def demand_mart_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge order reports into the stored mart in monthly loads, so late-arriving reports update existing rows.

    A load contains all reports received in one month. A load that has changed since it was applied, as the current
    month does daily, replaces its previous revision. Loads no longer in the source table are retained in the mart.
    """
    output = Output(spark, output_dir)
    received_month = F.trunc(F.to_date("received_at"), "month")
    orders = read_table(spark, data_dir, "delivery_orders").withColumn(
        "load", received_month
    )
    aggregated = checkpoint_as_table(
        join_weather(
            aggregate_hourly_orders(orders, "load"),
            weather_clean(spark, data_dir),
            "load",
        )
    )
    by_load = aggregated.repartitionByRange(
        tasks_for(aggregated.count()), "load", *AREA
    )
    loads = Output(spark)["loads"].write_table(by_load, partition_by=["load"])
    release_checkpoints(aggregated)
    fingerprint = F.format_string(
        "%d-%x", F.count("*"), F.bit_xor(F.xxhash64(*MART_COLUMNS))
    )
    # One row per month, so this is safe to collect.
    summaries = loads.groupBy("load").agg(
        fingerprint, F.array(F.min("order_date"), F.max("order_date"))
    )
    for load_month, *summary in sorted(summaries.collect()):
        load_df = loads.filter(F.col("load") == load_month).drop("load")
        merge_load(merged_mart_table(output), load_df, f"{load_month:%Y-%m}", *summary)
    return read_merged_mart(output)
