"""Export hubs and their members as GeoJSON features for map libraries and GIS tools."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.functions.geo import TravelModel
from hubscape.functions.maps import (
    geojson_feature,
    marker_size,
    outline_geometry,
    palette_index,
    point_geometry,
)
from hubscape.plans.housing import apartment_geocode
from hubscape.plans.stations import assign_stations, stations_with_hulls
from hubscape.plans.store_hubs import store_hub_assignment
from hubscape.plans.stores import areas_with_hulls
from hubscape.session import checkpoint
from hubscape.sources.outputs import Output


def store_hub_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    travel: TravelModel = TravelModel(),
) -> DataFrame:
    """Export the map of store hubs as GeoJSON lines: a marker per store, and each hub's centre and outline."""
    stores = checkpoint(store_hub_assignment(spark, data_dir, travel))
    hubs = checkpoint(areas_with_hulls(stores, "hub_id", list_flat=False))
    return _export_layers(
        Output(spark, output_dir)["store_hub_map"],
        _build_layer(
            "store", stores, "entry_id", point_geometry(), "store_name", "hub_id"
        ),
        _build_layer("hub", hubs, "hub_id", point_geometry(), "stores"),
        _build_layer("hub_outline", hubs, "hub_id", outline_geometry("hull"), "stores"),
    )


def station_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Export the map of housing stations as GeoJSON lines, with marker sizes and a palette index per station."""
    members = checkpoint(
        assign_stations(apartment_geocode(spark, data_dir, cache_dir)).filter("kept")
    )
    stations = checkpoint(stations_with_hulls(members, list_flat=False))
    colour = palette_index("hub_id").alias("palette_index")
    size = marker_size(F.col("households")).alias("marker_size")
    return _export_layers(
        Output(spark, output_dir)["station_map"],
        _build_layer(
            "complex",
            members,
            "complex_id",
            point_geometry(),
            "complex_name",
            "hub_id",
            colour,
            size,
        ),
        _build_layer(
            "station",
            stations,
            "hub_id",
            point_geometry(),
            "dong",
            "complexes",
            "households",
            colour,
        ),
        _build_layer(
            "station_outline", stations, "hub_id", outline_geometry("hull"), colour
        ),
    )


def _build_layer(
    name: str,
    df: DataFrame,
    id_column: str,
    geometry: Column,
    *properties: Column | str
) -> DataFrame:
    layer = F.lit(name).alias("layer")
    feature = geojson_feature(geometry, layer, id_column, *properties)
    return df.select(
        layer, F.col(id_column).alias("feature_id"), feature.alias("feature")
    )


def _export_layers(output: Output, *layers: DataFrame) -> DataFrame:
    features = reduce(DataFrame.union, layers)
    output.write_lines(features.select("feature"))
    return features
