"""Schemas and readers for the input tables, each stored at ``<data_dir>/<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hubscape.sources import filesystem

SCHEMAS = {
    "delivery_orders": (
        "order_date string, order_hour int, category string, province string, district string, "
        "order_count bigint, received_at timestamp_ntz"
    ),
    "weather_obs": (
        "obs_id bigint, province string, observed_at string, temp_c double, rain_mm double, snow_cm double"
    ),
    "visibility_obs": "obs_id bigint, province string, observed_at string, visibility_10m double",
    "crawl_categories": "category string, crawl_rank int",
    "crawl_listings": (
        "listing_id bigint, search_area string, category string, store_id bigint, store_name string, "
        "address string, crawled_at timestamp_ntz"
    ),
    "store_directory": "entry_id bigint, category string, store_name string, address string",
    "apartment_complexes": (
        "complex_id bigint, address string, complex_name string, building_count int, households double"
    ),
    "geocode_replies": "request_id bigint, query_text string, fetched_at timestamp_ntz, reply_body string",
    "csv_files": "file_id bigint, feed string, folder string, file_name string, file_year int, file_bytes binary",
    "order_files": "file_id bigint, file_name string, file_bytes binary",
    "weather_files": "file_id bigint, file_name string, file_bytes binary",
    "footfall_files": "file_id bigint, file_name string, file_year int, file_bytes binary",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared schema.

    Declared columns missing from the files are read as null, so ``required`` columns are first validated
    against the Parquet file schema.
    """
    path = table_path(data_dir, name)
    if required:
        require_columns(spark.read.parquet(path), required, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning by ID if it is too small to use all cores."""
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, df.columns[0])
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a table, or return ``None`` if it does not exist."""
    return (
        read_table(spark, data_dir, name)
        if filesystem.exists(spark, table_path(data_dir, name))
        else None
    )


def read_evolving_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an evolving schema, merging the file schemas and trimming column names."""
    df = spark.read.option("mergeSchema", True).parquet(table_path(data_dir, name))
    return df.toDF(*(column.strip() for column in df.columns))


def require_columns(df: DataFrame, required: Sequence[str], source: str) -> None:
    """Fail fast if required columns are missing, reporting the missing and available columns."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the columns {missing}; found {df.columns}"
        )
