import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubscape.operators.components import connected_components
from hubscape.operators.groups import join_in_blocks
from hubscape.operators.hulls import compute_group_hulls
from hubscape.operators.nearest import group_diameters, nearest_on_globe, nearest_other
from hubscape.operators.reach import count_within, assign_connected_zones, pairs_within
from hubscape.operators.tiles import distinct_sites, quadtree_tiles
from hubscape.session import checkpoint
from tests import brute_force
from tests.support import assert_same_rows, records

parametrize_capacity = pytest.mark.parametrize(
    "capacity", [2048, 16], ids=["whole groups", "split groups"]
)


@parametrize_capacity
def test_nearest_other_breaks_ties_by_id(points, places, capacity):
    expected = []
    for group in places.values():
        for point_id, point in group.items():
            candidates = [
                (math.dist(point, other), other_id)
                for other_id, other in group.items()
                if other_id != point_id
            ]
            distance, neighbour_id = min(candidates, default=(None, None))
            expected.append(
                {"id": point_id, "neighbour_id": neighbour_id, "distance_deg": distance}
            )
    actual_df = nearest_other(points, ["place"], "id", capacity)
    assert_same_rows(records(actual_df.select(*expected[0])), expected, 1e-12)


@parametrize_capacity
def test_nearest_on_globe_finds_target_at_any_distance(
    points, places, all_points, capacity
):
    targets = {**places["town"], **places["antimeridian"]}
    expected = []
    for probe_id, point in all_points.items():
        distance, target_id = min(
            (brute_force.haversine_km(point, other), other_id)
            for other_id, other in targets.items()
        )
        expected.append(
            {"probe": probe_id, "target": target_id, "distance_km": distance}
        )
    actual_df = nearest_on_globe(
        points.selectExpr("id as probe", "lat", "lon"),
        points.filter("place in ('town', 'antimeridian')").selectExpr(
            "id as target", "lat", "lon"
        ),
        capacity,
    )
    assert_same_rows(records(actual_df.drop("lat", "lon")), expected)


def test_nearest_on_globe_keeps_probes_when_targets_are_empty(points, all_points):
    empty_targets_df = points.limit(0).selectExpr("id as target", "lat", "lon")
    actual = records(
        nearest_on_globe(
            points.selectExpr("id as probe", "lat", "lon"), empty_targets_df
        )
    )
    assert [(row["target"], row["distance_km"]) for row in actual] == [
        (None, None)
    ] * len(all_points)


@parametrize_capacity
def test_group_diameters_match_brute_force_worldwide(points, places, capacity):
    expected = [
        {
            "place": name,
            "points": len(group),
            "diameter_km": float(brute_force.distance_matrix_km(group.values()).max()),
        }
        for name, group in places.items()
    ]
    assert_same_rows(
        records(group_diameters(points, ["place"], "id", capacity)), expected
    )


@parametrize_capacity
def test_hulls_list_vertices_or_fall_back_to_all_points(points, places, capacity):
    expected = [
        {
            "place": name,
            "n": len(group),
            "hull": brute_force.outline(
                [group[point_id] for point_id in sorted(group)]
            ),
        }
        for name, group in places.items()
    ]
    assert_same_rows(
        records(
            compute_group_hulls(
                points, ["place"], "id", [F.count("*").alias("n")], capacity
            )
        ),
        expected,
        0,
    )


def test_hull_keeps_all_vertices_when_they_exceed_capacity(spark):
    ring = [
        (math.cos(step * math.tau / 60), math.sin(step * math.tau / 60))
        for step in range(60)
    ]
    ring_df = spark.createDataFrame(
        [(0, point_id, *point) for point_id, point in enumerate(ring)],
        "g int, id int, lat double, lon double",
    )
    assert records(compute_group_hulls(ring_df, ["g"], "id", [F.count("*")], 20))[0][
        "hull"
    ] == brute_force.outline(ring)


@pytest.mark.parametrize(
    ("limit_km", "block_rows"), [(0.834, 2048), (0.834, 8), (3000.0, 2048)]
)
def test_pairs_within_returns_all_pairs_in_radius(
    points, all_points, limit_km, block_rows
):
    ids = sorted(all_points)
    distances = brute_force.distance_matrix_km(
        [all_points[point_id] for point_id in ids]
    )
    expected = [
        {"id_a": ids[a], "id_b": ids[b], "distance_km": float(distances[a, b])}
        for a, b in zip(*np.nonzero(np.triu(distances <= limit_km, 1)))
    ]
    assert_same_rows(
        records(pairs_within(points, "id", limit_km, block_rows)), expected
    )


@pytest.mark.parametrize("patch_sites", [256, 4])
def test_count_within_includes_duplicate_points(points, all_points, patch_sites):
    sites_df = checkpoint(distinct_sites(points, [], "id"))
    neighbour_counts = dict(
        zip(
            all_points,
            (brute_force.distance_matrix_km(all_points.values()) <= 0.834)
            .sum(axis=1)
            .tolist(),
        )
    )
    expected = [
        {"site": row["site"], "reached": neighbour_counts[row["site"]]}
        for row in records(sites_df)
    ]
    assert_same_rows(
        records(count_within(sites_df, sites_df, 0.834, patch_sites)), expected
    )


def make_sites_df(spark, rows):
    return checkpoint(
        spark.createDataFrame(
            rows, "site bigint, copies bigint, lat double, lon double"
        )
    )


def test_count_within_tiles_only_dense_areas(spark, monkeypatch):
    dense_sites = [(site_id, 1, 37.5 + site_id * 1e-7, 127.0) for site_id in range(10)]
    sparse_sites = [(site_id, 1, site_id / 10, 20.0) for site_id in range(10, 50)]
    tiled_site_ids = []

    def spy_quadtree_tiles(points_df, *args):
        tiled_site_ids.extend(row["site"] for row in records(points_df))
        return quadtree_tiles(points_df, *args)

    monkeypatch.setattr("hubscape.operators.reach.quadtree_tiles", spy_quadtree_tiles)
    sites_df = make_sites_df(spark, dense_sites + sparse_sites)
    assert dict(count_within(sites_df, sites_df, 0.834, 4).collect()) == {
        i: 10 if i < 10 else 1 for i in range(50)
    }
    assert sorted(tiled_site_ids) == list(range(10))


@pytest.mark.parametrize("limit_km", [0.834, 1500.0, 25_000.0])
def test_at_most_four_cells_cover_each_probe_radius(spark, monkeypatch, limit_km):
    bounding_boxes = [
        ((37.5, 127), (37.55, 127.06)),
        ((-0.02, 179.98), (0.02, 180.02)),
        ((89.93, -180), (90, 180)),
        ((-90, -180), (-89.93, 180)),
        ((-90, -180), (90, 180)),
    ]
    samples = np.vstack(
        [np.random.default_rng(5).uniform(*box, (200, 2)) for box in bounding_boxes]
    )
    coords = [(lat, (lon + 180) % 360 - 180) for lat, lon in samples.tolist()]
    cells_per_probe = []

    def spy_join_in_blocks(probes_df, *args):
        cells_per_probe.extend(
            row["count"] for row in records(probes_df.groupBy("site").count())
        )
        return join_in_blocks(probes_df, *args)

    monkeypatch.setattr("hubscape.operators.reach.join_in_blocks", spy_join_in_blocks)
    sites_df = make_sites_df(
        spark, [(site_id, 1, *point) for site_id, point in enumerate(coords)]
    )
    expected = (brute_force.distance_matrix_km(coords) <= limit_km).sum(axis=1).tolist()
    assert dict(count_within(sites_df, sites_df, limit_km).collect()) == dict(
        enumerate(expected)
    )
    assert max(cells_per_probe) <= 4


@pytest.mark.parametrize("patch_sites", [256, 2])
def test_count_within_sums_duplicate_sites_and_skips_null_coordinates(
    spark, patch_sites
):
    point = (37.5, 127.0)
    null_coord_sites = [(7, 1, None, None), (8, 1, 37.5, None), (9, 1, None, 127.0)]
    probes_df = make_sites_df(
        spark,
        [
            (1, 1, *point),
            (1, 1, 37.501, 127.0),
            (None, 1, *point),
            (2, 1, 0.0, 0.0),
            *null_coord_sites,
        ],
    )
    targets_df = make_sites_df(
        spark, [(1, 2, *point), (1, 2, *point), (None, 1, *point), *null_coord_sites]
    )
    assert dict(count_within(probes_df, targets_df, 0.834, patch_sites).collect()) == {
        1: 10,
        None: 5,
    }
    assert count_within(
        probes_df, make_sites_df(spark, []), 0.834, patch_sites
    ).isEmpty()


@pytest.mark.parametrize("limit_km", [0.25, 0.834, 1500.0])
def test_zones_group_transitively_connected_sites(points, all_points, limit_km):
    zones = records(
        assign_connected_zones(checkpoint(distinct_sites(points, [], "id")), limit_km)
    )
    expected = brute_force.connected_zones(all_points, limit_km)
    assert sum(row["copies"] for row in zones) == len(all_points)
    assert all(row["zone"] == expected[row["site"]] for row in zones)


def test_connected_components_merges_paths_across_blocks(spark):
    node_ids = np.random.default_rng(3).permutation(600).tolist()
    edges = [
        (node_ids[step], node_ids[step + 1], step) for step in range(599) if step != 399
    ]
    actual_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other_node bigint, x bigint"),
        ["x"],
        2,
    )
    expected = [
        {"node": node, "component": min(path)}
        for path in (node_ids[:400], node_ids[400:])
        for node in path
    ]
    assert_same_rows(records(actual_df), expected)
