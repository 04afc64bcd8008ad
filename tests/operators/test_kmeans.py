import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubscape.operators.kmeans import fit_centres, weighted_sites
from hubscape.operators.silhouette import (
    build_coreset,
    mean_silhouette,
    with_silhouettes,
)
from hubscape.session import checkpoint
from tests import brute_force
from tests.support import assert_same_rows, group_rows, records


def weighted(points_df):
    return points_df.withColumn("weight", F.expr("0.15d + pmod(id, 7) / 7"))


def assert_converged_and_scored(fit: dict, members: list[dict]) -> float:
    """Assert that a k-means fit has converged and has the correct silhouette score, and return its weighted inertia."""
    points = np.array([(row["lat"], row["lon"]) for row in members])
    weights = np.array([row["weight"] for row in members])
    centres = np.array([(centre["lat"], centre["lon"]) for centre in fit["centres"]])
    squared_distances = brute_force.squared_distances(points, centres)
    labels = squared_distances.argmin(axis=1)
    assert set(labels) == set(range(fit["k"])) and fit["points"] == len(members)
    for label, centre in enumerate(centres):
        mean = np.average(
            points[labels == label], axis=0, weights=weights[labels == label]
        )
        assert np.abs(mean - centre).max() < 1e-10
    assert fit["score"] == pytest.approx(
        np.average(brute_force.silhouette_samples(points, labels), weights=weights),
        abs=1e-9,
    )
    return weights @ squared_distances.min(axis=1)


@pytest.mark.parametrize("capacity", [2048, 64], ids=["in one task", "distributed"])
def test_kmeans_converges_near_reference_cost(points, capacity):
    groups = group_rows(records(weighted(points)), "place")
    sites_df = checkpoint(weighted_sites(weighted(points), ["place"], "id"))
    fits = records(
        fit_centres(
            sites_df,
            ["place"],
            lambda _, n: [k for k in (2, 5) if k <= n],
            42,
            capacity=capacity,
        )
    )
    assert len(fits) == 2 * 7 + 2
    for fit in fits:
        members = groups[(fit["place"],)]
        reference_cost = brute_force.kmeans_cost(
            [(row["lat"], row["lon"]) for row in members],
            [row["weight"] for row in members],
            fit["k"],
        )
        assert (
            assert_converged_and_scored(fit, members) <= 1.05 * reference_cost + 1e-20
        )


def test_iterations_do_not_inflate_plan_size_estimate(points, capsys):
    """If sizeInBytes is squared on every iteration, Spark's optimiser soon spends minutes multiplying it."""
    sites_df = checkpoint(
        weighted_sites(weighted(points.filter("place = 'town'")), ["place"], "id")
    )
    fit_centres(
        sites_df, ["place"], lambda *_: [3], 42, scored=False, capacity=64
    ).explain("cost")
    assert not re.search(r"sizeInBytes=[\d.]+E\+\d+", capsys.readouterr().out)


@pytest.mark.parametrize(
    "capacity", [2048, 128], ids=["one block", "summarised blocks"]
)
def test_distributed_fit_matches_single_task_fit(spark, capacity):
    rows = [
        ("big", point_id, *point)
        for point_id, point in enumerate(brute_force.town(4000, 2))
    ]
    points_df = weighted(
        spark.createDataFrame(rows, "place string, id bigint, lat double, lon double")
    )
    sites_df = checkpoint(weighted_sites(points_df, ["place"], "id"))
    fit_dfs = (
        fit_centres(sites_df, ["place"], lambda *_: [1, 3, 8], 42, capacity=size)
        for size in (capacity, 4000)
    )
    assert sites_df.count() > capacity
    assert_same_rows(*map(records, fit_dfs), tolerance=1e-11)


def test_large_group_converges_on_all_points_regardless_of_partitioning(spark):
    rows = [
        ("big", point_id, *point)
        for point_id, point in enumerate(brute_force.town(9000, 8))
    ]
    points_df = weighted(
        spark.createDataFrame(rows, "place string, id bigint, lat double, lon double")
    )
    fits = [
        records(
            fit_centres(
                checkpoint(weighted_sites(df, ["place"], "id")),
                ["place"],
                lambda *_: [8],
                42,
            )
        )
        for df in (points_df, points_df.repartition(3))
    ]
    members = records(points_df)
    reference_cost = brute_force.kmeans_cost(
        [row[2:] for row in rows], [row["weight"] for row in members], 8
    )
    assert assert_converged_and_scored(fits[0][0], members) <= 1.05 * reference_cost
    assert_same_rows(*fits, tolerance=1e-12)


@pytest.mark.parametrize("capacity", [2048, 8], ids=["whole groups", "split groups"])
def test_silhouettes_match_brute_force(points, capacity):
    labelled_df = points.withColumn(
        "label",
        F.expr("concat(floor(lat * 40), '/', floor(lon * 40), '/', pmod(id, 2))"),
    )
    expected = {}
    for members in group_rows(records(labelled_df), "place").values():
        labels = [row["label"] for row in members]
        if len(set(labels)) > 1:
            silhouettes = brute_force.silhouette_samples(
                [(row["lat"], row["lon"]) for row in members], labels
            )
            expected.update(zip((row["id"] for row in members), silhouettes))
    sites_df = checkpoint(
        weighted_sites(weighted(labelled_df), ["place", "label"], "id")
    )
    actual = records(with_silhouettes(sites_df, ["place"], "label", capacity))
    assert sum(row["copies"] for row in actual) == len(expected)
    assert all(
        row["silhouette"] == pytest.approx(expected[row["site"]], abs=1e-10)
        for row in actual
    )


def test_coreset_preserves_silhouette_score_with_outliers(spark):
    clusters = [
        [*brute_force.town(4000, seed, lon=160 + seed / 50), (30.0 + seed, 150.0)]
        for seed in range(3)
    ]
    rows = [
        ("city", label, label * 10**6 + i, *point)
        for label in range(3)
        for i, point in enumerate(clusters[label])
    ]
    points_df = weighted(
        spark.createDataFrame(
            rows, "place string, label int, id bigint, lat double, lon double"
        )
    )
    sites_df = checkpoint(weighted_sites(points_df, ["place", "label"], "id"))
    coreset_df = checkpoint(build_coreset(sites_df, ["place"], "label"))
    assert coreset_df.count() < sites_df.count() / 5
    scores = [
        records(mean_silhouette(with_silhouettes(df, ["place"], "label"), ["place"]))
        for df in (coreset_df, sites_df)
    ]
    assert_same_rows(*scores, tolerance=0.005)
