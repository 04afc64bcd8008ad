"""Build the demand mart and footfall projection directly from raw CSV feeds of any size.

The files contain one record per line. Each feed in ``data_dir`` is either a table of files or a directory named
after the feed. Invalid files and records are quarantined with a rejection reason.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.encodings import UTF8
from hubscape.operators.groups import top_rows
from hubscape.plans.footfall import LATEST_YEAR, TREND_YEARS, grown, with_growth_ratio
from hubscape.plans.ingest import RECORD_KEY, load_footfall, load_orders, load_weather
from hubscape.plans.mart import filter_district, join_weather, write_mart
from hubscape.plans.orders import AREA_HOUR
from hubscape.plans.reporting import log_preview
from hubscape.session import run_concurrently
from hubscape.sources.deliveries import read_feed_lines
from hubscape.sources.outputs import Output

MAX_MEASURES = 10_000


def delivered_demand_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    district: str | None = None,
) -> DataFrame:
    """Build the hourly demand mart from raw order and weather files, keeping each hour's last delivered reading."""
    output = Output(spark, output_dir)
    orders, readings = run_concurrently(
        spark,
        lambda: load_orders(
            read_feed_lines(spark, data_dir, "orders", "order_files"), output
        ),
        lambda: load_weather(
            read_feed_lines(spark, data_dir, "weather", "weather_files"), output
        ),
    )
    demand = (
        filter_district(orders, district)
        .groupBy(*AREA_HOUR)
        .agg(F.sum(F.zeroifnull("order_count")).alias("demand"))
    )
    weather = top_rows(
        readings, ["province", "obs_date", "obs_hour"], list(map(F.desc, RECORD_KEY))
    ).drop(*RECORD_KEY)
    mart = write_mart(join_weather(demand, weather), output["delivered_mart"])
    log_preview("delivered demand mart", mart, AREA_HOUR)
    return mart


def delivered_footfall_projection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    district: str | None = None,
    latest_year: int = LATEST_YEAR,
) -> DataFrame:
    """Project next year's footfall from four years of raw files, returning one row per record and measure.

    The CSV export is in wide format: one row per record, with a column for every measure found in any of those years.
    """
    output = Output(spark, output_dir)
    footfall = load_footfall(
        read_feed_lines(spark, data_dir, "footfall", "footfall_files"), output
    )
    footfall = footfall.filter(
        F.col("file_year").between(latest_year - TREND_YEARS + 1, latest_year)
    )
    measures = sorted(
        row.measure
        for row in footfall.select("measure").distinct().take(MAX_MEASURES + 1)
    )
    if len(measures) > MAX_MEASURES:
        raise ValueError(f"the files name more than {MAX_MEASURES} measures")

    footfall = filter_district(footfall, district)
    with_growth = with_growth_ratio(
        footfall,
        footfall.withColumnRenamed("people", "people_cnt"),
        output,
        latest_year,
    )
    projection = with_growth.select(
        *RECORD_KEY, "district", "etl_ymd", "time_cd", "measure", grown("people")
    )
    pivot_expr = F.array(
        *(F.max(F.when(F.col("measure") == name, F.col("people"))) for name in measures)
    )
    wide_df = projection.groupBy(*RECORD_KEY, "etl_ymd", "district", "time_cd").agg(
        pivot_expr.alias("values")
    )
    values = (F.col("values")[index] for index in range(len(measures)))
    wide_df = wide_df.select("etl_ymd", "district", "time_cd", *values).toDF(
        "ETL_YMD", "CTY_NM", "TIME_CD", *measures
    )
    output["delivered_projection"].write_csv(wide_df, UTF8)
    return projection.drop("record_index")
