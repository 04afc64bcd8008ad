"""Housing register jobs: study area extracts, household statistics and geocoding."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.encodings import CP949, fits_encoding
from hubscape.functions.parsing import finite_or_null
from hubscape.functions.text import address_prefix_by_word, extract_district
from hubscape.operators.geometry import POINT
from hubscape.operators.groups import (
    lookup_join,
    repartition_by_keys,
    with_group_totals,
)
from hubscape.operators.quantiles import exact_quantiles
from hubscape.operators.substrings import join_on_substring
from hubscape.plans.geocoding import address_points, with_points
from hubscape.plans.mart import STUDY_DISTRICT
from hubscape.plans.reporting import log_preview
from hubscape.plans.stores import DONG_KEY
from hubscape.session import checkpoint, run_concurrently
from hubscape.sources.outputs import Output
from hubscape.sources.tables import read_for_parsing, read_table

log = logging.getLogger(__name__)

HISTOGRAM_BINS = 30
CURVE_POINTS = 200
AREA_BUCKETS = 16


def with_integer_households(complexes: DataFrame) -> DataFrame:
    """Keep complexes with a finite household count and truncate it toward zero to an integer."""
    return complexes.withColumn(
        "households", finite_or_null("households").try_cast("bigint")
    ).filter("households is not null")


def locate_complexes(
    complexes: DataFrame, points: DataFrame, *extra_columns: str
) -> DataFrame:
    """Geocode ``complexes`` using ``points``, dropping those without a household count or a matching address."""
    geocoded = with_points(
        with_integer_households(complexes), address_prefix_by_word("address"), points
    ).filter("lat is not null")
    return geocoded.select(
        "complex_id",
        "complex_name",
        "clean_address",
        *DONG_KEY,
        "households",
        *POINT,
        *extra_columns,
    )


def complex_points(
    spark: SparkSession, data_dir: str, points: DataFrame | None = None
) -> DataFrame:
    """Geocode the housing complexes that have a household count and a known address, without caching the result.

    Pass precomputed address coordinates as ``points`` to avoid parsing the reply log.
    """
    points = address_points(spark, data_dir) if points is None else points
    return locate_complexes(read_table(spark, data_dir, "apartment_complexes"), points)


def cached_complex_points(cache: Output, data_dir: str) -> DataFrame:
    """Read the result of :func:`complex_points` from ``cache``, computing and storing it on a cache miss."""
    return cache["located_complexes"].reuse_or_build(
        lambda: complex_points(cache.spark, data_dir)
    )


def apartment_geocode(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Geocode housing complexes once; later runs with the same ``cache_dir`` reuse the result."""
    geocoded = cached_complex_points(Output(spark, cache_dir), data_dir)
    log.info("%d housing complexes are located", geocoded.count())
    return geocoded


def apartment_area_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    area: str = STUDY_DISTRICT,
) -> DataFrame:
    """Export the complexes whose address contains ``area`` as CP949-encoded CSV.

    Rows that cannot be encoded in CP949 are written to a quarantine table to avoid corrupting them.
    """
    extract = checkpoint(
        read_table(spark, data_dir, "apartment_complexes")
        .filter(F.col("address").contains(area))
        .withColumn("households", finite_or_null("households"))
        .withColumn("fits_cp949", fits_encoding(CP949, "address", "complex_name"))
    )
    output = Output(spark, output_dir)
    run_concurrently(
        spark,
        lambda: output["area_extract"].write_csv(
            extract.filter("fits_cp949").drop("fits_cp949"), CP949
        ),
        lambda: output["area_extract_set_aside"].write_table(
            extract.filter("not fits_cp949").drop("fits_cp949")
        ),
        lambda: log_preview(f"housing in {area}", extract, ["complex_id"]),
    )
    return extract


def apartment_area_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the complexes for all crawled search areas at once, using a substring join on the address.

    The output is bucketed and sorted by area; use :func:`read_area` to read a single area.
    """
    complexes = read_for_parsing(spark, data_dir, "apartment_complexes").select(
        "complex_id",
        "complex_name",
        finite_or_null("households").alias("households"),
        "address",
    )
    listings = read_table(spark, data_dir, "crawl_listings")
    extracts = (
        join_on_substring(complexes, "complex_id", "address", listings, "search_area")
        .drop("address")
        .withColumn("bucket", F.pmod(F.hash("search_area"), AREA_BUCKETS))
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", "search_area")
    )
    return (
        Output(spark, output_dir)["area_extracts"]
        .write_table(extracts, partition_by=["bucket"])
        .drop("bucket")
    )


def read_area(spark: SparkSession, output_dir: str, area: str) -> DataFrame:
    """Read one area from the output of :func:`apartment_area_split`, pruning other buckets and row groups."""
    extracts = Output(spark, output_dir)["area_extracts"].read_table()
    in_bucket = F.col("bucket") == F.pmod(F.hash(F.lit(area)), AREA_BUCKETS)
    return extracts.filter(in_bucket & (F.col("search_area") == area)).drop("bucket")


def count_by_households(complexes: DataFrame, district: Column) -> DataFrame:
    """Count complexes by district and household count. All household statistics derive from this frequency table."""
    return checkpoint(
        with_integer_households(complexes)
        .groupBy(district.alias("district"), "households")
        .count()
    )


def _read_household_frequencies(
    spark: SparkSession, data_dir: str, area: str | None
) -> DataFrame:
    """Return frequencies per district or, given ``area``, treat addresses containing it as one district so named."""
    complexes = read_table(spark, data_dir, "apartment_complexes")
    if area is None:
        return count_by_households(complexes, extract_district("address"))
    return count_by_households(
        complexes.filter(F.col("address").contains(area)), F.lit(area)
    )


def _district_moments(frequencies: DataFrame) -> DataFrame:
    """Compute ``n``, ``mean``, ``lo``, ``hi`` and ``squares`` (the sum of squared deviations) per district."""
    mean = F.expr("sum(count * double(households)) / sum(count)")
    return (
        with_group_totals(frequencies, ["district"], mean=mean)
        .groupBy("district")
        .agg(
            F.sum("count").alias("n"),
            F.max("mean").alias("mean"),
            F.min("households").alias("lo"),
            F.max("households").alias("hi"),
            F.expr("sum(count * pow(households - mean, 2)) as squares"),
        )
    )


def describe_households(frequencies: DataFrame) -> DataFrame:
    """Compute each district's count, mean, spread and quartiles from the output of :func:`count_by_households`."""
    quartiles = exact_quantiles(
        frequencies, ["district"], "households", {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    )
    return (
        _district_moments(frequencies)
        .join(quartiles.drop("n"), "district")
        .selectExpr(
            "district",
            "n as complexes",
            "mean as mean_households",
            "q2 as median_households",
            "lo as min_households",
            "hi as max_households",
            "sqrt(squares / n) as std_households",
            "q1",
            "q3",
        )
    )


def household_statistics(
    spark: SparkSession, data_dir: str, area: str | None = None
) -> DataFrame:
    """Summarize housing complex sizes per district, or for one area, as the basis for household weights."""
    return describe_households(_read_household_frequencies(spark, data_dir, area))


def household_histogram(
    spark: SparkSession,
    data_dir: str,
    bins: int = HISTOGRAM_BINS,
    area: str | None = None,
) -> DataFrame:
    """Count each district's housing complexes in equal-width bins of household count, including empty bins."""
    if bins < 1:
        raise ValueError(f"bins must be at least 1, not {bins}")
    frequencies = _read_household_frequencies(spark, data_dir, area)
    ranges = frequencies.groupBy("district").agg(
        F.min("households").alias("lo"), F.max("households").alias("hi")
    )
    # Integer division puts a value on an inner edge in the upper bin. If all values are equal, use the middle bin.
    bin_index = f"if(lo = hi, {bins // 2}, least({bins}bd * (households - lo) div (hi - lo), {bins - 1}))"
    counts = (
        lookup_join(frequencies, ranges, ["district"])
        .groupBy("district", F.expr(f"int({bin_index}) as bin"))
        .agg(F.sum("count").alias("complexes"))
    )
    return (
        ranges.selectExpr(
            "district",
            "lo - if(lo = hi, 0.5d, 0) as start",
            "if(lo = hi, 1d, hi - lo) as span",
            f"explode(sequence(0, {bins - 1})) as bin",
        )
        .join(counts, ["district", "bin"], "left")
        .selectExpr(
            "district",
            "bin",
            f"start + bin * span / {bins} as bin_low",
            f"start + (bin + 1) * span / {bins} as bin_high",
            "coalesce(complexes, 0) as complexes",
        )
    )


def household_density_curve(
    spark: SparkSession, data_dir: str, area: str | None = None
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of household counts per district, scaled to overlay its histogram.

    The bandwidth follows Scott's rule. Equal values are pre-aggregated, so the cost per district is the number
    of distinct household counts times the number of grid points.
    """
    frequencies = _read_household_frequencies(spark, data_dir, area)
    bandwidth = "sqrt(squares / (n - 1)) * pow(n, -0.2) as bandwidth"
    districts = (
        _district_moments(frequencies)
        .filter("lo < hi")
        .selectExpr("district", "lo", "double(hi) as hi", bandwidth)
    )
    return (
        repartition_by_keys(
            lookup_join(frequencies, districts, ["district"]),
            ["district", "households"],
        )
        .withColumn("grid_index", F.expr(f"explode(sequence(0, {CURVE_POINTS - 1}))"))
        .withColumn("x", F.expr(f"lo + grid_index * (hi - lo) / {CURVE_POINTS - 1}"))
        .withColumn(
            "kernel",
            F.expr(
                "exp(-0.5d * pow((x - households) / bandwidth, 2)) / bandwidth / sqrt(2 * pi())"
            ),
        )
        .groupBy("district", "grid_index")
        .agg(
            F.max("x").alias("x"),
            F.max("bandwidth").alias("bandwidth"),
            F.expr("sum(count * kernel) / sum(count) as density"),
            F.expr(f"sum(count * kernel) * max(hi - lo) / {HISTOGRAM_BINS} as height"),
        )
    )
