"""Column expressions for map styling and GeoJSON output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PALETTE_SIZE = 16


def marker_size(households: Column) -> Column:
    """Return the marker diameter in pixels, based on the household count of a complex."""
    return F.when(households > 1500, 15).when(households > 700, 10).otherwise(6)


def palette_index(hub_id: Column | str) -> Column:
    """Map a hub id to an index in the colour palette."""
    return F.pmod(hub_id, F.lit(PALETTE_SIZE)).cast("int")


def outline_shape(hull: Column | str) -> Column:
    """Classify a hull as a ``polygon``, ``line`` or ``point`` by its vertex count."""
    return (
        F.when(F.size(hull) >= 3, "polygon")
        .when(F.size(hull) == 2, "line")
        .otherwise("point")
    )


def point_geometry() -> Column:
    """Build a GeoJSON Point from the ``lat`` and ``lon`` columns, or return null if ``lat`` is null."""
    return F.when(F.isnotnull("lat"), _geojson_geometry("Point", F.array("lon", "lat")))


def outline_geometry(hull: Column | str) -> Column:
    """Build a GeoJSON Polygon, LineString or Point from a hull, depending on its distinct vertex count."""
    # GeoJSON puts longitude first, which flips the winding order; reverse the ring to keep it counter-clockwise.
    vertices = F.reverse(
        F.transform(
            F.array_distinct(hull), lambda point: F.array(point["lon"], point["lat"])
        )
    )
    shape = outline_shape(vertices)
    return (
        F.when(
            shape == "polygon",
            _geojson_geometry(
                "Polygon", F.array(F.array_append(vertices, vertices[0]))
            ),
        )
        .when(shape == "line", _geojson_geometry("LineString", vertices))
        .otherwise(_geojson_geometry("Point", vertices[0]))
    )


def geojson_feature(geometry: Column, *properties: Column | str) -> Column:
    """Serialize a geometry and its properties as a GeoJSON Feature (RFC 7946)."""
    template = '{"type":"Feature","geometry":%s,"properties":%s}'
    properties_json = F.to_json(F.struct(*properties), {"ignoreNullFields": "false"})
    return F.format_string(
        template, F.coalesce(geometry, F.lit("null")), properties_json
    )


def _geojson_geometry(geometry_type: str, coordinates: Column) -> Column:
    return F.to_json(
        F.struct(F.lit(geometry_type).alias("type"), coordinates.alias("coordinates"))
    )
