import json

import numpy as np
import pytest

from hubscape.operators.distance_sums import EXACT, MULTILEVEL
from hubscape.plans import coverage, stations
from hubscape.plans.housing import complex_points
from hubscape.sources.outputs import Output
from tests import brute_force
from tests.support import (
    assert_same_rows,
    group_rows,
    records,
    query_sql_records,
    write_tables,
)

DONG_KEY = ("district", "dong")


def coordinates(rows, prefix: str = "") -> np.ndarray:
    return np.array([(row[f"{prefix}lat"], row[f"{prefix}lon"]) for row in rows])


@pytest.fixture(scope="module")
def dongs(data_dir):
    return group_rows(
        query_sql_records(data_dir, "household_weight_scaling"), *DONG_KEY
    )


@pytest.fixture(scope="module")
def search(spark, data_dir):
    return group_rows(
        records(stations.dong_hub_count_search(spark, data_dir)), *DONG_KEY
    )


@pytest.fixture(scope="module")
def assignment(spark, data_dir):
    return {
        row["complex_id"]: row
        for row in records(stations.population_hub_assignment(spark, data_dir))
    }


def test_weighted_kmeans_converges_near_reference_cost(spark, data_dir, dongs):
    actual = {
        row["complex_id"]: row
        for row in records(stations.dong_weighted_kmeans(spark, data_dir))
    }
    assert len(actual) == sum(map(len, dongs.values()))
    cost = ref_cost = 0
    for members in dongs.values():
        points = coordinates(members)
        weights = np.array([row["weight"] for row in members])
        results = [actual[row["complex_id"]] for row in members]
        centroids, labels = coordinates(results, "centre_"), np.array(
            [row["cluster"] for row in results]
        )
        k = min(3, len(np.unique(points, axis=0)))
        assert set(labels) == set(range(k)) and {row["k"] for row in results} == {k}
        for mask in (labels == label for label in range(k)):
            assert (
                np.abs(
                    centroids[mask]
                    - np.average(points[mask], axis=0, weights=weights[mask])
                ).max()
                < 1e-10
            )
        sq_dists = brute_force.squared_distances(points, centroids)
        assert (sq_dists.diagonal() == sq_dists.min(axis=1)).all()
        cost = cost + weights @ sq_dists.diagonal()
        ref_cost = ref_cost + brute_force.kmeans_cost(points, weights, k)
    assert cost <= 1.05 * ref_cost


def test_search_clustering_cost_is_near_reference(dongs, search):
    cost = ref_cost = 0
    for key, fits in search.items():
        points = coordinates(dongs[key])
        weights = np.array([row["weight"] for row in dongs[key]])
        for fit in fits:
            cost += weights @ brute_force.squared_distances(
                points, coordinates(fit["centres"])
            ).min(axis=1)
            ref_cost += brute_force.kmeans_cost(points, weights, fit["k"])
    assert cost <= 1.05 * ref_cost


def test_multilevel_silhouettes_match_exact_for_large_neighbourhood(spark, tmp_path):
    geocodes = {
        f"P D {'A' if i % 40 else 'B'} road {i}": point
        for i, point in enumerate(brute_force.town(48_000, 1))
    }
    data_dir = write_tables(
        tmp_path,
        apartment_complexes=[
            (i, address, "", 1, float(i % 90)) for i, address in enumerate(geocodes)
        ],
        geocode_replies=[
            (i, address, None, json.dumps({"addresses": [{"x": lon, "y": lat}]}))
            for i, (address, (lat, lon)) in enumerate(geocodes.items())
        ],
    )
    exact, multilevel = (
        records(stations.dong_silhouette(spark, data_dir, method))
        for method in (EXACT, MULTILEVEL)
    )
    assert sum(row["dong"] == "A" for row in exact) > 40_000
    assert_same_rows(multilevel, exact, tolerance=1e-9)


def test_search_scores_every_feasible_k_and_selects_best(dongs, search):
    for key, members in dongs.items():
        points, fits = coordinates(members), sorted(
            search.get(key, []), key=lambda fit: fit["k"]
        )
        assert [fit["k"] for fit in fits] == list(
            range(2, min(8, len(points) - 1, len(np.unique(points, axis=0))) + 1)
        )
        for fit in fits:
            labels = brute_force.squared_distances(
                points, coordinates(fit["centres"])
            ).argmin(axis=1)
            score = np.average(
                brute_force.silhouette_samples(points, labels),
                weights=[row["weight"] for row in members],
            )
            assert fit["complexes"] == len(members) and fit["score"] == pytest.approx(
                score, abs=1e-9
            )
            assert fit["chosen"] == (
                fit is max(fits, key=lambda candidate: candidate["score"])
            )


def test_hub_ids_are_contiguous_per_neighbourhood(data_dir, search, assignment):
    geocoded = sorted(
        query_sql_records(data_dir, "apartment_noise_filter"),
        key=lambda row: row["complex_id"],
    )
    assert len(assignment) == len(geocoded)
    next_id = 0
    for key, members in group_rows(geocoded, *DONG_KEY).items():
        inliers = [row for row in members if row["kept"]]
        labels = (
            np.array([assignment[row["complex_id"]]["hub_id"] for row in inliers])
            - next_id
        )
        chosen = [fit for fit in search.get(key, []) if fit["chosen"]]
        hub_count = (
            chosen[0]["k"]
            if chosen
            else 1 if len(members) < 3 else len(np.unique(coordinates(inliers), axis=0))
        )
        assert set(labels) == set(range(hub_count))
        for fit in chosen:
            assert (
                labels
                == brute_force.squared_distances(
                    coordinates(inliers), coordinates(fit["centres"])
                ).argmin(axis=1)
            ).all()
        next_id += hub_count
    for row in geocoded:
        actual = assignment[row["complex_id"]]
        assert actual["kept"] == row["kept"] == (actual["hub_id"] is not None)
        assert actual["palette_index"] == (
            actual["hub_id"] % 16 if row["kept"] else None
        )
        assert actual["marker_size"] == (
            15 if row["households"] > 1500 else 10 if row["households"] > 700 else 6
        )


def test_stations_aggregate_assigned_complexes(
    spark, data_dir, assignment, tmp_path, caplog
):
    geocoded = sorted(
        query_sql_records(data_dir, "apartment_geocode"),
        key=lambda row: row["complex_id"],
    )
    dong_sizes = {
        key: len(members) for key, members in group_rows(geocoded, *DONG_KEY).items()
    }
    expected = []
    assigned = [{**row, **assignment[row["complex_id"]]} for row in geocoded]
    for (hub_id, *dong), members in group_rows(assigned, "hub_id", *DONG_KEY).items():
        households = [row["households"] for row in members]
        weights = households if dong_sizes[tuple(dong)] >= 3 else [1] * len(members)
        centroid = (
            np.average(coordinates(members), axis=0, weights=weights).tolist()
            if sum(weights)
            else [None, None]
        )
        hull = brute_force.outline([(row["lat"], row["lon"]) for row in members])
        if hub_id is not None:
            columns = (
                "hub_id",
                *DONG_KEY,
                "complexes",
                "households",
                "lat",
                "lon",
                "hull",
            )
            expected.append(
                dict(
                    zip(
                        columns,
                        (hub_id, *dong, len(members), sum(households), *centroid, hull),
                    )
                )
            )
    assert_same_rows(
        records(stations.population_hub_placement(spark, data_dir, str(tmp_path))),
        expected,
    )
    output = Output(spark, str(tmp_path))
    assert output["complex_stations"].read_table().count() == len(geocoded)
    assert spark.read.json(output["stations"].current()).count() == len(expected)
    assert spark.read.json(output["station_complexes"].current()).count() == sum(
        row["complexes"] for row in expected
    )
    assert f"{len(expected)} stations in all" in caplog.text


def test_approx_silhouettes_are_close_to_exact(spark, data_dir):
    exact = group_rows(query_sql_records(data_dir, "dong_silhouette"), "district")
    estimates = records(stations.dong_silhouette_approx(spark, data_dir))
    assert len(estimates) == len(exact)
    for row in estimates:
        members = exact[(row["district"],)]
        assert (row["complexes"], row["dongs"]) == (
            len(members),
            len(group_rows(members, "dong")),
        )
        assert row["score_estimate"] == pytest.approx(
            members[0]["district_score"], abs=0.01
        )


def test_reach_check_flags_stations_exceeding_travel_time_limit(
    spark, data_dir, assignment
):
    members = [
        {**row, **assignment[row["complex_id"]]}
        for row in query_sql_records(data_dir, "household_weight_scaling")
    ]
    expected = []
    for key, rows in group_rows(members, "hub_id", *DONG_KEY).items():
        km = float(brute_force.distance_matrix_km(coordinates(rows)).max())
        minutes = 60 * km * 1.35 * 2.22 / 15
        metrics = {
            "complexes": len(rows),
            "diameter_km": km,
            "diameter_minutes": minutes,
            "violates": minutes > 10,
        }
        expected.append({**dict(zip(("hub_id", *DONG_KEY), key)), **metrics})
    assert_same_rows(records(coverage.station_reach_check(spark, data_dir)), expected)


def test_weights_are_unchanged_when_neighbourhoods_exceed_capacity(spark, awkward_dir):
    complexes_df = complex_points(spark, awkward_dir)
    low_capacity_df = stations.compute_complex_weights(complexes_df, capacity=3)
    assert_same_rows(
        records(low_capacity_df),
        records(stations.compute_complex_weights(complexes_df)),
        1e-13,
    )


def test_station_placement_runs_bounded_number_of_spark_jobs(spark, tiny_dir):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "placement")
    try:
        stations.population_hub_placement(spark, tiny_dir)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("placement")) <= 30
