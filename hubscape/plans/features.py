"""Feature engineering and train/test splits for the hourly demand mart."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hubscape.functions import calendar
from hubscape.operators.groups import Transform
from hubscape.plans.mart import demand_mart, demand_mart_visibility
from hubscape.plans.orders import AREA, AREA_HOUR
from hubscape.plans.weather import WEATHER_MEASURES
from hubscape.session import checkpoint

SEED = 42
TEST_FRACTION = 0.2

SIMPLE_FEATURES = ("order_hour", *WEATHER_MEASURES, *calendar.WEEKDAY_FLAGS)
CORRELATED_FEATURES = (
    *WEATHER_MEASURES,
    "visibility_10m",
    "outdoor_index",
    "is_holiday",
    "is_peak",
)

# Outdoor index weights in degrees per mm of rain and per cm of snow, and the most comfortable temperature.
RAIN_DEGREES = 2.5
SNOW_DEGREES = 4.0
COMFORT_TEMP_C = 17.5

_NON_FEATURE_COLUMNS = {*AREA, "order_date", "demand", "log_demand", "split"}


def feature_names(df: DataFrame) -> list[str]:
    """Return the feature column names, excluding the area, date, target and split columns."""
    return [name for name in df.columns if name not in _NON_FEATURE_COLUMNS]


def with_simple_features(df: DataFrame) -> DataFrame:
    """Drop rows with a null temperature and add the weekday flags required by :data:`SIMPLE_FEATURES`."""
    return df.filter("temp_c is not null").withColumns(
        calendar.weekday_flags("order_date")
    )


def outdoor_index(precipitation_sign: int) -> Column:
    """Return temperature with weighted rain and snow added (+1, base set) or subtracted (-1, extended set)."""
    rain_weight = precipitation_sign * RAIN_DEGREES
    snow_weight = precipitation_sign * SNOW_DEGREES
    return (
        F.col("temp_c")
        + rain_weight * F.col("rain_mm")
        + snow_weight * F.col("snow_cm")
    )


def base_features(
    mart: DataFrame, holidays: Sequence[str] = calendar.HOLIDAYS
) -> DataFrame:
    """Build the base features: weather, visibility if present, outdoor index, and holiday, peak and weekday flags."""
    hour = F.col("order_hour")
    measures = [
        name for name in (*WEATHER_MEASURES, "visibility_10m") if name in mart.columns
    ]
    return mart.select(*AREA_HOUR, "demand", *measures).withColumns(
        {
            "is_holiday": calendar.is_holiday(F.col("order_date"), holidays).cast(
                "int"
            ),
            "is_peak": (calendar.is_lunch(hour) | calendar.is_dinner(hour)).cast("int"),
            "outdoor_index": outdoor_index(+1),
            **calendar.weekday_flags("order_date"),
        }
    )


def extended_features(base: DataFrame) -> DataFrame:
    """Add calendar fields, dayparts, cyclic encodings, weather interactions and the log target to the base features."""
    hour, temp = F.col("order_hour"), F.col("temp_c")
    month = F.month("order_date")
    weekday = F.weekday("order_date")
    flags = {
        "is_weekend": calendar.is_weekend("order_date"),
        "is_lunch": calendar.is_lunch(hour),
        "is_dinner": calendar.is_dinner(hour),
        "is_late_night": calendar.is_late_night(hour),
        "has_rain": F.col("rain_mm") > 0,
        "has_snow": F.col("snow_cm") > 0,
    }
    return base.withColumns(
        {
            "outdoor_index": outdoor_index(-1),
            "month_num": month,
            "day_num": F.dayofmonth("order_date"),
            "weekday_num": weekday,
            **{name: flag.cast("int") for name, flag in flags.items()},
            **calendar.cyclic_encoding("hour", hour, 24),
            **calendar.cyclic_encoding("month", month, 12),
            **calendar.cyclic_encoding("weekday", weekday, 7),
            "temp_rain": temp * F.col("rain_mm"),
            "temp_squared": temp * temp,
            "comfort": -F.abs(temp - COMFORT_TEMP_C),
            "log_demand": F.log1p("demand"),
        }
    )


def with_calendar_split(df: DataFrame) -> DataFrame:
    """Add ``split``, assigning every fifth hour to ``test``. The offset shifts daily to cover all hours of the day."""
    return df.withColumn(
        "split",
        F.expr("if((dayofyear(order_date) + order_hour) % 5 = 0, 'test', 'train')"),
    )


def split_mart(mart: DataFrame, materialise: Transform = checkpoint) -> DataFrame:
    """Materialise the mart's model columns for reuse in fitting and scoring, then add the calendar split."""
    return with_calendar_split(materialise(mart.drop("weekday", "sector")))


def with_random_split(
    df: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``, randomly assigning ``test_share`` of each area's rows to ``test``."""
    return df.withColumn(
        "split", F.when(is_sampled(test_share, seed), "test").otherwise("train")
    )


def random_rank(seed: int) -> Column:
    """Return each row's 1-based pseudorandom rank within its area, determined only by the seed and the keys."""
    row_hash = F.xxhash64(F.lit(seed), *AREA_HOUR)
    return F.row_number().over(
        Window.partitionBy(*AREA).orderBy(row_hash, "order_date", "order_hour")
    )


def is_sampled(fraction: float, seed: int) -> Column:
    """Return a predicate that randomly samples ``fraction`` of each area's rows, rounding the sample size up."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, not {fraction}")
    row_count = F.count("*").over(Window.partitionBy(*AREA))
    # Use a decimal so that floating-point error cannot push a whole-number product up to the next integer.
    return random_rank(seed) <= F.ceil(row_count * F.lit(Decimal(str(fraction))))


def demand_features_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base feature set: weather, visibility, holiday and peak flags, outdoor index and weekday."""
    return base_features(demand_mart_visibility(spark, data_dir))


def demand_features_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extended feature set: calendar fields, dayparts, cyclic encodings, interactions and the log target."""
    return extended_features(demand_features_base(spark, data_dir))


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Create a reproducible random train/test split, stratified by district, for reuse across feature sets."""
    return with_random_split(demand_mart(spark, data_dir), test_share, seed).select(
        *AREA_HOUR, "split"
    )


def feature_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each weather and calendar feature with demand, per district."""
    features = demand_features_base(spark, data_dir)
    available_features = [
        name for name in CORRELATED_FEATURES if name in features.columns
    ]
    # Spark's corr() fails on a constant column in ANSI mode.
    correlation = """
        case when min(value) < max(value) and min(demand) < max(demand)
        then try_divide(covar_pop(value, demand), stddev_pop(value) * stddev_pop(demand)) end
    """
    return (
        features.unpivot([*AREA, "demand"], available_features, "feature", "value")
        .withColumn("demand", F.expr("if(value is null, null, demand)"))
        .groupBy(*AREA, "feature")
        .agg(F.count("value").alias("n"), F.expr(correlation).alias("correlation"))
    )
