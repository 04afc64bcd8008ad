import json
import math

import pytest

from hubscape.plans import map_layers
from hubscape.sources.outputs import Output
from tests.support import group_rows, records, query_sql_records


@pytest.mark.parametrize(
    ("job", "source", "member_layer", "hub_layer"),
    [
        (map_layers.store_hub_map, "store_map_export", "store", "hub"),
        (map_layers.station_map, "household_weight_scaling", "complex", "station"),
    ],
)
def test_markers_are_within_hub_convex_hull(
    spark, awkward_dir, tmp_path, job, source, member_layer, hub_layer
):
    rows = records(job(spark, awkward_dir, str(tmp_path)))
    assert spark.read.text(
        Output(spark, str(tmp_path))[job.__name__].current()
    ).count() == len(rows)
    layers = {
        name: {row["feature_id"]: json.loads(row["feature"]) for row in layer_rows}
        for (name,), layer_rows in group_rows(rows, "layer").items()
    }
    markers = layers[member_layer].values()
    hulls = layers[f"{hub_layer}_outline"]
    expected = [
        [row["lon"], row["lat"]] for row in query_sql_records(awkward_dir, source)
    ]
    assert sorted(marker["geometry"]["coordinates"] for marker in markers) == sorted(
        expected
    )
    assert layers[hub_layer].keys() == hulls.keys()
    assert {"Point", "Polygon"} <= {hull["geometry"]["type"] for hull in hulls.values()}
    for marker in markers:
        x, y = marker["geometry"]["coordinates"]
        geometry_type, coordinates = hulls[marker["properties"]["hub_id"]][
            "geometry"
        ].values()
        if geometry_type == "Polygon":
            (ring,) = coordinates
            cross_products = [
                (bx - ax) * (y - ay) - (by - ay) * (x - ax)
                for (ax, ay), (bx, by) in zip(ring, ring[1:])
            ]
            assert ring[0] == ring[-1] and min(cross_products) > -1e-15
        else:
            start, end = (
                coordinates if geometry_type == "LineString" else [coordinates] * 2
            )
            assert math.dist(start, (x, y)) + math.dist((x, y), end) == pytest.approx(
                math.dist(start, end), abs=1e-13
            )
