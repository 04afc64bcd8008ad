"""End-to-end housing study for one area, from the housing register to a CSV export."""

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.encodings import CP949, UTF8
from hubscape.functions.text import empty_to_null
from hubscape.operators.groups import lookup_join
from hubscape.operators.tasks import schema_of
from hubscape.plans.features import SEED
from hubscape.plans.geocoding import address_points
from hubscape.plans.housing import (
    apartment_area_extract,
    describe_households,
    locate_complexes,
    count_by_households,
)
from hubscape.plans.mart import STUDY_DISTRICT
from hubscape.plans.reporting import log_map_centre
from hubscape.plans.stations import assign_stations, station_centres
from hubscape.session import checkpoint, run_concurrently
from hubscape.sources.csv_format import detect_encoding, read_csv
from hubscape.sources.outputs import Output
from hubscape.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


def read_area_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a housing register extract encoded in CP949, or in UTF-8 if the file has been re-saved."""
    return read_csv(
        spark,
        [path],
        SCHEMAS["apartment_complexes"],
        detect_encoding(spark, path, (CP949, UTF8)),
    )


def area_station_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
    area: str = STUDY_DISTRICT,
    seed: int = SEED,
) -> DataFrame:
    """Extract, summarise and geocode one area's housing, assign stations and export the result as a CP949 CSV.

    All stages use the written extract, and the returned rows are read back from the export. Each area has its own
    coordinate cache in ``cache_dir``.
    """
    output = Output(spark, output_dir)
    apartment_area_extract(spark, data_dir, output.path, area)
    extract = checkpoint(read_area_extract(spark, output["area_extract"].current()))

    def write_statistics() -> None:
        statistics = describe_households(count_by_households(extract, F.lit(area)))
        log.info(
            "households in %s: %s",
            area,
            output["household_statistics"].write_table(statistics).first(),
        )

    def geocode_complexes() -> DataFrame:
        register = extract.withColumn("full_address", F.col("address"))
        return locate_complexes(
            register, address_points(spark, data_dir), "full_address", "building_count"
        )

    cache = Output(spark, cache_dir)[
        f"located_in_{hashlib.sha256(area.encode()).hexdigest()[:16]}"
    ]
    geocoded, _ = run_concurrently(
        spark, lambda: cache.reuse_or_build(geocode_complexes), write_statistics
    )
    complexes = checkpoint(assign_stations(geocoded, seed))
    stations = station_centres(complexes.filter("kept")).selectExpr(
        "hub_id", "lat as hub_lat", "lon as hub_lon"
    )
    result = lookup_join(complexes, stations, ["hub_id"], "left").select(
        "complex_id",
        F.col("full_address").alias("address"),
        empty_to_null(F.col("complex_name")).alias("complex_name"),
        *(
            "building_count",
            "households",
            "district",
            "dong",
            "lat",
            "lon",
            "kept",
            "hub_id",
            "hub_lat",
            "hub_lon",
        ),
    )
    path, _, _ = run_concurrently(
        spark,
        lambda: output["area_stations"].write_csv(result, CP949),
        lambda: log_map_centre(f"housing in {area}", geocoded),
        lambda: log.info("%d stations in %s", stations.count(), area),
    )
    return read_csv(spark, [path], schema_of(result, result.columns), CP949)
