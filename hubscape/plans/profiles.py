"""Demand mart profiling before modelling: nulls, distributions, outliers, seasonality and rain lift.

Exact quantiles are affordable here because an area has at most one mart row per calendar hour.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubscape.functions import calendar
from hubscape.operators.groups import repartition_by_keys
from hubscape.plans.mart import demand_mart
from hubscape.plans.orders import AREA, AREA_HOUR
from hubscape.plans.weather import WEATHER_MEASURES
from hubscape.session import checkpoint, run_concurrently
from hubscape.sources.outputs import Output

log = logging.getLogger(__name__)

PEAK_HOURS = 3

# Tukey's rule: an outlier lies more than this many interquartile ranges above the third quartile.
IQR_MULTIPLIER = 1.5


def null_profile(df: DataFrame) -> DataFrame:
    """Return one row per column of any DataFrame, with its position, type, null count and null percentage."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("total_rows"),
            F.count_if(F.isnull(name)).alias("null_rows"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return (
        df.agg(F.array(*profiles).alias("profiles"))
        .select(F.inline("profiles"))
        .withColumn("null_pct", F.expr("try_divide(100 * null_rows, total_rows)"))
    )


def describe_areas(mart: DataFrame) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per area and measure."""
    return (
        repartition_by_keys(mart, AREA)
        .unpivot(list(AREA), ["demand", *WEATHER_MEASURES], "measure", "value")
        .groupBy(*AREA, "measure")
        .agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            *(
                F.percentile("value", [0.25, 0.5, 0.75])[i].alias(q)
                for i, q in enumerate(("q25", "q50", "q75"))
            ),
            F.max("value").alias("max_value"),
        )
    )


def outlier_fences(hourly_demand: DataFrame) -> DataFrame:
    """Compute each area's demand quartiles ``q1`` and ``q3``, and the upper Tukey ``fence`` used to detect surges."""
    quartiles = F.percentile("demand", [0.25, 0.75])
    return (
        hourly_demand.groupBy(*AREA)
        .agg(quartiles[0].alias("q1"), quartiles[1].alias("q3"))
        .withColumn("fence", _upper_fence(F.col("q1"), F.col("q3")))
    )


def _upper_fence(q1: Column, q3: Column) -> Column:
    return q3 + IQR_MULTIPLIER * (q3 - q1)


def hourly_means(mart: DataFrame) -> DataFrame:
    """Compute mean demand per area and hour of day; hours absent from the mart do not count as zeros."""
    return (
        mart.groupBy(*AREA, "order_hour")
        .agg(F.count("*").alias("days"), F.sum("demand").alias("total_demand"))
        .withColumn("mean_demand", F.expr("total_demand / days"))
    )


def peak_hours(by_hour: DataFrame) -> DataFrame:
    """Return each area's top :func:`hourly_means` rows by mean demand; ties go to the earlier hour."""
    rank_window = Window.partitionBy(*AREA).orderBy(F.desc("mean_demand"), "order_hour")
    rank = F.row_number().over(rank_window).alias("peak_rank")
    return by_hour.select(*AREA, rank, "order_hour", "mean_demand").filter(
        f"peak_rank <= {PEAK_HOURS}"
    )


def weekday_means(mart: DataFrame) -> DataFrame:
    """Compute and rank each area's mean demand for all seven days of the week, including those without data."""
    weekday_stats = [
        F.expr(
            f"struct({day} as weekday_num, count_if(weekday_num = {day}) as hours, "
            f"avg(demand) filter (where weekday_num = {day}) as mean_demand)"
        )
        for day in range(len(calendar.WEEKDAY_NAMES))
    ]
    rank_window = Window.partitionBy(*AREA).orderBy(
        F.desc_nulls_last("mean_demand"), "weekday_num"
    )
    return (
        mart.withColumn("weekday_num", F.weekday("order_date"))
        .groupBy(*AREA)
        .agg(F.array(*weekday_stats).alias("days"))
        .select(*AREA, F.inline("days"))
        .select(
            *AREA,
            "weekday_num",
            calendar.weekday_name(F.col("weekday_num")).alias("weekday"),
            "hours",
            "mean_demand",
            F.row_number().over(rank_window).alias("demand_rank"),
        )
    )


def rain_means(mart: DataFrame) -> DataFrame:
    """Compute mean demand per area for rainy and dry hours, and the percentage lift in rainy hours."""
    return (
        mart.groupBy(*AREA)
        .agg(
            F.expr("count_if(rain_mm > 0) as rainy_hours"),
            F.expr("count_if(rain_mm = 0) as dry_hours"),
            F.expr("avg(demand) filter (where rain_mm > 0) as rainy_mean"),
            F.expr("avg(demand) filter (where rain_mm = 0) as dry_mean"),
        )
        .withColumn(
            "lift_pct", F.expr("try_divide(100 * (rainy_mean - dry_mean), dry_mean)")
        )
    )


def mart_null_profile(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """List every mart column with its type, null count and null percentage."""
    return null_profile(demand_mart(spark, data_dir, district))


def mart_describe(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """Compute exact descriptive statistics of demand, temperature, rain and snow for every district."""
    return describe_areas(demand_mart(spark, data_dir, district))


def demand_surge_hours(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """List the hours in which a district's demand exceeded its upper Tukey fence, with that hour's weather."""
    area_window = Window.partitionBy(*AREA)
    return (
        demand_mart(spark, data_dir, district)
        .withColumns(
            {
                "quartiles": F.percentile("demand", [0.25, 0.75]).over(area_window),
                "hours": F.count("*").over(area_window),
            }
        )
        .withColumn("fence", _upper_fence(F.col("quartiles")[0], F.col("quartiles")[1]))
        .filter("demand > fence")
        .withColumn("surge_pct", 100 * F.count("*").over(area_window) / F.col("hours"))
        .select(*AREA_HOUR, "demand", "rain_mm", "snow_cm", "fence", "surge_pct")
    )


def hourly_demand_profile(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """Compute each district's mean demand by hour of day."""
    return hourly_means(demand_mart(spark, data_dir, district))


def peak_hours_top3(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """Find each district's three busiest hours of the day."""
    return peak_hours(hourly_demand_profile(spark, data_dir, district))


def weekday_demand_profile(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """Rank all seven days of the week by mean hourly demand in each district."""
    return weekday_means(demand_mart(spark, data_dir, district))


def rain_demand_lift(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """Compare each district's mean demand in rainy and dry hours."""
    return rain_means(demand_mart(spark, data_dir, district))


def calendar_daypart_demand(
    spark: SparkSession, data_dir: str, district: str | None = None
) -> DataFrame:
    """Compare each district's lunch, dinner and late-night demand across holidays, weekends and workdays."""
    day = F.col("order_date")
    hour = F.col("order_hour")
    day_type = (
        F.when(calendar.is_holiday(day), "holiday")
        .when(calendar.is_weekend(day), "weekend")
        .otherwise("workday")
    )
    daypart = (
        F.when(calendar.is_lunch(hour), "lunch")
        .when(calendar.is_dinner(hour), "dinner")
        .when(calendar.is_late_night(hour), "late_night")
        .otherwise("other")
    )
    return (
        demand_mart(spark, data_dir, district)
        .groupBy(*AREA, day_type.alias("day_type"), daypart.alias("daypart"))
        .agg(
            F.count("*").alias("hours"),
            F.avg("demand").alias("mean_demand"),
            F.max("demand").alias("max_demand"),
        )
    )


def demand_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    district: str | None = None,
) -> DataFrame:
    """Build a data quality report per district: row count, nulls, surges, peak hours, busiest day and rain lift.

    Also writes the supporting tables: column profile, descriptive statistics, and hourly, weekday and rain means.
    """
    mart = checkpoint(demand_mart(spark, data_dir, district))
    output = Output(spark, output_dir)
    column_profiles, _, by_hour, by_weekday, by_rain = run_concurrently(
        spark,
        lambda: output["column_profile"]
        .write_table(null_profile(mart))
        .take(len(mart.columns)),
        lambda: output["descriptive_statistics"].write_table(describe_areas(mart)),
        lambda: output["hourly_means"].write_table(hourly_means(mart)),
        lambda: output["weekday_means"].write_table(weekday_means(mart)),
        lambda: output["rain_means"].write_table(rain_means(mart)),
    )
    for profile in column_profiles:
        log.info(
            "mart column %s (%s): %d nulls",
            profile.column_name,
            profile.data_type,
            profile.null_rows,
        )

    surges = (
        mart.join(outlier_fences(mart), list(AREA))
        .groupBy(*AREA, "q1", "q3", "fence")
        .agg(
            F.count("*").alias("hours"),
            F.expr("count_if(temp_c is null) as missing_temp"),
            F.expr("count_if(demand > fence) as surge_hours"),
        )
        .select(*AREA, "hours", "missing_temp", "q1", "q3", "fence", "surge_hours")
        .withColumn("surge_pct", F.expr("100 * surge_hours / hours"))
    )
    ranked_hours = F.sort_array(F.collect_list(F.struct("peak_rank", "order_hour")))[
        "order_hour"
    ]
    return (
        surges.join(
            peak_hours(by_hour).groupBy(*AREA).agg(ranked_hours.alias("peak_hours")),
            list(AREA),
        )
        .join(
            by_weekday.filter("demand_rank = 1").selectExpr(
                *AREA, "weekday as busiest_weekday"
            ),
            list(AREA),
        )
        .join(by_rain.selectExpr(*AREA, "lift_pct as rain_lift_pct"), list(AREA))
    )
