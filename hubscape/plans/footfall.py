"""Footfall trends and next-year projections from yearly files with evolving schemas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.encodings import UTF8
from hubscape.functions.parsing import finite_or_null
from hubscape.functions.text import trim_white_space
from hubscape.operators.groups import lookup_join
from hubscape.plans.mart import filter_district
from hubscape.plans.reporting import log_preview
from hubscape.sources.outputs import Output
from hubscape.sources.tables import read_evolving_table

# The year covered by ``footfall_latest``, and the length of the trend window ending in that year.
LATEST_YEAR = 2025
TREND_YEARS = 4

_ROW_KEY = ("file_year", "district", "etl_ymd", "time_cd")


def measure_names(df: DataFrame) -> list[str]:
    """Return the footfall count columns, matched by name because the schema varies between years."""
    return [name for name in df.columns if "cnt" in name]


def union_years(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing measures with null. Each must have a ``file_year`` column."""
    normalised = [
        df.withColumn("etl_ymd", F.col("etl_ymd").cast("string")) for df in dfs
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        normalised,
    )
    return (
        combined.withColumn("district", trim_white_space("cty_nm"))
        .filter("district != ''")
        .select(
            *_ROW_KEY,
            *(finite_or_null(name).alias(name) for name in measure_names(combined)),
        )
    )


def yearly_totals(footfall: DataFrame, latest_year: int = LATEST_YEAR) -> DataFrame:
    """Compute row counts and total footfall per district and trend year, filling missing years with zero."""
    row_total = sum(map(F.zeroifnull, measure_names(footfall)), F.lit(0.0))
    yearly_aggregates = [
        F.expr(
            f"struct({year} as file_year, count_if(file_year = {year}) as source_rows, "
            f"sum(if(file_year = {year}, people, 0)) as total)"
        )
        for year in _trend_years(latest_year)
    ]
    return (
        footfall.withColumn("people", row_total)
        .groupBy("district")
        .agg(F.array(*yearly_aggregates).alias("years"))
        .select("district", F.inline("years"))
    )


def district_trends(footfall: DataFrame, latest_year: int = LATEST_YEAR) -> DataFrame:
    """Fit a least-squares trend to each district's yearly totals and derive next year's growth."""
    latest_total = F.expr(
        f"max(total) filter (where file_year = {latest_year}) as total_{latest_year}"
    )
    return (
        yearly_totals(footfall, latest_year)
        .groupBy("district")
        .agg(latest_total, *_trend_line(latest_year))
        .withColumn(
            "growth_ratio",
            F.try_divide(f"forecast_{latest_year + 1}", f"total_{latest_year}"),
        )
        .withColumn("growth_pct", F.expr("100 * (growth_ratio - 1)"))
    )


def _trend_years(latest_year: int) -> list[int]:
    return list(range(latest_year - TREND_YEARS + 1, latest_year + 1))


def _trend_line(latest_year: int) -> list[Column]:
    # Use the forecast year as the origin so that the intercept is the forecast.
    year_offset = F.col("file_year") - (latest_year + 1)
    forecast = F.regr_intercept("total", year_offset).alias(
        f"forecast_{latest_year + 1}"
    )
    return [F.regr_slope("total", year_offset).alias("slope"), forecast]


def footfall_union(
    spark: SparkSession, data_dir: str, latest_year: int = LATEST_YEAR
) -> DataFrame:
    """Union the yearly footfall tables by column name into one wide table tagged by year."""
    archive = read_evolving_table(spark, data_dir, "footfall_archive")
    latest = read_evolving_table(spark, data_dir, "footfall_latest").withColumn(
        "file_year", F.lit(latest_year)
    )
    return union_years([archive, latest])


def footfall_yearly_totals(
    spark: SparkSession, data_dir: str, latest_year: int = LATEST_YEAR
) -> DataFrame:
    """Sum all footfall measures per district and year."""
    return yearly_totals(footfall_union(spark, data_dir, latest_year), latest_year)


def footfall_trend(
    spark: SparkSession, data_dir: str, latest_year: int = LATEST_YEAR
) -> DataFrame:
    """Fit a linear trend to each district's yearly footfall and forecast next year's total and growth."""
    return district_trends(footfall_union(spark, data_dir, latest_year), latest_year)


def footfall_segment_trend(
    spark: SparkSession, data_dir: str, latest_year: int = LATEST_YEAR
) -> DataFrame:
    """Fit trends per district, time of day and sex/age segment. Missing years are excluded, not zero-filled."""
    footfall = footfall_union(spark, data_dir, latest_year).filter(
        "time_cd is not null"
    )
    group_keys = ["district", "time_cd"]
    measures = measure_names(footfall)
    return (
        footfall.filter(F.col("file_year").isin(_trend_years(latest_year)))
        .groupBy(*group_keys, "file_year")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .unpivot([*group_keys, "file_year"], measures, "measure", "total")
        .filter("total is not null")
        .groupBy(*group_keys, "measure")
        .agg(
            F.count("*").cast("int").alias("years"),
            F.max_by("total", "file_year").alias("latest_total"),
            *_trend_line(latest_year),
        )
    )


def with_growth_ratio(
    df: DataFrame, footfall: DataFrame, output: Output, latest_year: int
) -> DataFrame:
    """Write and log growth from ``footfall``, join it to the latest year of ``df`` and advance the dates by a year."""
    growth = district_trends(footfall, latest_year).select(
        "district", "growth_ratio", "growth_pct"
    )
    growth = output["footfall_growth"].write_table(growth)
    log_preview("footfall growth per district", growth, ["district"])
    shifted_date = F.replace(
        "etl_ymd", F.lit(str(latest_year)), F.lit(str(latest_year + 1))
    )
    return lookup_join(
        df.filter(f"file_year = {latest_year}"), growth, ["district"]
    ).withColumn("etl_ymd", shifted_date)


def grown(measure: str) -> Column:
    """Scale a measure by ``growth_ratio`` and round to two decimal places."""
    # rint rounds half to even on the binary value, whereas bround would use its decimal representation.
    return F.expr(f"rint(`{measure}` * growth_ratio * 100) / 100").alias(measure)


def footfall_projection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    latest_year: int = LATEST_YEAR,
    district: str | None = None,
) -> DataFrame:
    """Project next year's footfall by scaling the latest year's records by each district's growth ratio."""
    footfall = filter_district(footfall_union(spark, data_dir, latest_year), district)
    output = Output(spark, output_dir)
    projection = with_growth_ratio(footfall, footfall, output, latest_year).select(
        "district", "etl_ymd", "time_cd", *map(grown, measure_names(footfall))
    )
    output["footfall_projection"].write_csv(projection, UTF8)
    return projection
