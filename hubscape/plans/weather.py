"""Deduplicate weather station logs to one reading per province and hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.parsing import finite_or_null, parse_minute_timestamp
from hubscape.operators.groups import evaluate_once
from hubscape.sources.tables import read_table

WEATHER_MEASURES = ("temp_c", "rain_mm", "snow_cm")

# Join key between weather readings and orders.
PROVINCE_HOUR = ("province", "order_date", "order_hour")


def latest_readings(readings: DataFrame, *measures: str) -> DataFrame:
    """Return the reading with the highest ``obs_id`` per province and hour; corrections replace whole rows.

    Also supports streaming DataFrames. Non-finite measures become null.
    """
    return (
        evaluate_once(
            readings.filter("province is not null"),
            observed_at=parse_minute_timestamp("observed_at"),
        )
        .filter("observed_at is not null")
        .groupBy(
            "province",
            F.to_date("observed_at").alias("obs_date"),
            F.hour("observed_at").alias("obs_hour"),
        )
        .agg(
            F.max("obs_id").alias("obs_id"),
            F.count("*").alias("readings"),
            *(
                F.max_by(finite_or_null(measure), "obs_id").alias(measure)
                for measure in measures
            ),
        )
    )


def hourly_weather(readings: DataFrame) -> DataFrame:
    """Return cleaned hourly weather. Blank rain and snow mean zero; a blank temperature is unknown and stays null."""
    return latest_readings(readings, *WEATHER_MEASURES).fillna(
        0.0, ["rain_mm", "snow_cm"]
    )


def with_order_join_key(readings: DataFrame) -> DataFrame:
    """Project hourly readings to the :data:`PROVINCE_HOUR` join key and their measures."""
    renamed = readings.withColumnsRenamed(
        {"obs_date": "order_date", "obs_hour": "order_hour"}
    )
    return renamed.drop("obs_id", "readings")


def rejected_readings(readings: DataFrame) -> DataFrame:
    """Return raw rows with an invalid timestamp or a null province, with the rejection reason in ``outcome``."""
    reason = F.when(parse_minute_timestamp("observed_at").isNull(), "bad_time").when(
        F.isnull("province"), "no_place"
    )
    return readings.withColumn("outcome", reason).filter("outcome is not null")


def weather_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the raw station log to one reading per province and hour."""
    return hourly_weather(read_table(spark, data_dir, "weather_obs"))
