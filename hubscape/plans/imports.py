"""Import delivered CSV files into the data folder that other jobs use as input."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.operators.groups import lookup_join
from hubscape.operators.numbering import with_running_offset
from hubscape.plans import ingest
from hubscape.plans.footfall import LATEST_YEAR
from hubscape.session import checkpoint, run_concurrently
from hubscape.sources import filesystem
from hubscape.sources.deliveries import (
    FEEDS,
    list_deliveries,
    read_deliveries,
    read_lines,
)
from hubscape.sources.outputs import Output
from hubscape.sources.tables import read_table, table_path

log = logging.getLogger(__name__)

_OBSERVED_AT = "format_string('%s %02d:00', string(obs_date), obs_hour) as observed_at"


def read_csv_folder(
    spark: SparkSession, csv_dir: str, multiline: bool = True
) -> DataFrame:
    """Read the per-feed folders under ``csv_dir``, as whole files if ``multiline`` is set and as lines otherwise."""
    feeds = [feed for feed in FEEDS if filesystem.exists(spark, f"{csv_dir}/{feed}")]
    if not feeds:
        raise FileNotFoundError(f"{csv_dir} has none of the folders {list(FEEDS)}")
    reader = read_deliveries if multiline else read_lines
    return reduce(
        DataFrame.union, (reader(spark, f"{csv_dir}/{feed}", feed) for feed in feeds)
    )


def input_tables(
    files: DataFrame,
    arrival_times: DataFrame,
    output: Output,
    latest_year: int = LATEST_YEAR,
) -> dict[str, DataFrame]:
    """Load every feed, quarantining invalid data, and map the results to the input table names and schemas.

    ``arrival_times`` holds each order file's ``received_at``. Nulls default to the end of the order hour.
    """
    orders, weather, visibility, stores, complexes, footfall = run_concurrently(
        files.sparkSession,
        lambda: ingest.load_orders(files, output),
        lambda: _with_sequence_id(ingest.load_weather(files, output), "obs_id"),
        lambda: _with_sequence_id(ingest.load_visibility(files, output), "obs_id"),
        lambda: _with_sequence_id(ingest.load_stores(files, output), "entry_id"),
        lambda: _with_sequence_id(ingest.load_apartments(files, output), "complex_id"),
        lambda: _pivot_measures(ingest.load_footfall(files, output)),
    )
    hour_end = F.expr(
        "timestampadd(hour, order_hour + 1, cast(order_date as timestamp_ntz))"
    )
    time_columns = {
        "order_date": F.col("order_date").cast("string"),
        "received_at": F.coalesce("received_at", hour_end),
    }
    return {
        "delivery_orders": lookup_join(orders, arrival_times, ["file_id"])
        .withColumns(time_columns)
        .drop(*ingest.RECORD_KEY),
        "weather_obs": weather.selectExpr(
            "obs_id", "province", _OBSERVED_AT, "temp_c", "rain_mm", "snow_cm"
        ),
        "visibility_obs": visibility.selectExpr(
            "obs_id", "province", _OBSERVED_AT, "visibility_10m"
        ),
        "store_directory": stores.drop("encoding"),
        "apartment_complexes": complexes.drop("encoding"),
        "footfall_archive": footfall.filter(
            f"file_year is distinct from {latest_year}"
        ),
        "footfall_latest": footfall.filter(f"file_year = {latest_year}").drop(
            "file_year"
        ),
    }


def _order_files(spark: SparkSession, folder: str) -> DataFrame:
    if filesystem.exists(spark, folder):
        return list_deliveries(spark, folder, "orders")
    return spark.createDataFrame([], "file_id bigint, received_at timestamp_ntz")


def _with_sequence_id(df: DataFrame, id_column: str) -> DataFrame:
    """Replace ``file_id`` and ``record_index`` with an id ordered by both, so later deliveries take precedence."""
    record_counts = df.groupBy("file_id").agg(
        (F.max("record_index") + 1).alias("records")
    )
    offsets = with_running_offset(
        record_counts, "file_id", F.col("records"), "first_id"
    )
    with_offsets = lookup_join(df, offsets, ["file_id"])
    return with_offsets.selectExpr(
        f"first_id + record_index as {id_column}", *df.drop(*ingest.RECORD_KEY).columns
    )


def _pivot_measures(footfall: DataFrame) -> DataFrame:
    return checkpoint(
        footfall.withColumn("measure", F.lower("measure"))
        .groupBy(
            *ingest.RECORD_KEY,
            "file_year",
            "etl_ymd",
            F.col("district").alias("cty_nm"),
            "time_cd",
        )
        .pivot("measure")
        .agg(F.max("people"))
        .drop(*ingest.RECORD_KEY)
    )


def delivery_import(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    latest_year: int = LATEST_YEAR,
    received_at: str | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Import delivered CSV files into a data folder for other jobs and return each table's row count.

    ``data_dir`` contains either the ``csv_files`` table or the raw files in one folder per feed: orders,
    weather, visibility, stores, apartments and footfall. If no field in the raw files contains a line break,
    disable ``multiline`` to support files of any size. ``received_at`` sets the arrival time of orders and, for
    raw files, defaults to the file's modification time.

    The new data folder is written to the ``tables`` output. It supports the demand, footfall and household jobs,
    and the store and station jobs once the geocoder's reply log is populated. The harvest jobs and
    ``apartment_area_split`` also need the crawl tables, which no feed provides.
    """
    if filesystem.exists(spark, table_path(data_dir, "csv_files")):
        files = read_table(spark, data_dir, "csv_files")
        order_files = files.filter("feed = 'orders'").withColumn(
            "received_at", F.lit(None)
        )
    else:
        files = read_csv_folder(spark, data_dir, multiline)
        order_files = _order_files(spark, f"{data_dir}/orders")
    arrival_time = F.coalesce(
        F.lit(received_at).cast("timestamp_ntz"), "received_at"
    ).alias("received_at")
    output = Output(spark, output_dir)
    tables = input_tables(
        files, order_files.select("file_id", arrival_time), output, latest_year
    )
    tables = output["tables"].write_data_folder(tables)
    log.info("the imported data folder is %s", output["tables"].current())
    counts = (
        df.selectExpr(f"'{name}' as table_name", "count(*) as row_count")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)
