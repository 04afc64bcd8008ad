import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hubscape.operators.distance_sums import MULTILEVEL, distance_sums
from hubscape.operators.geometry import flat, globe
from hubscape.session import checkpoint
from tests import brute_force
from tests.support import records


def great_circle(point, others) -> np.ndarray:
    """Return great-circle distances in km using the arctangent formula, which is accurate even for antipodal points."""
    origin = globe(np.array([point]))[0]
    targets = globe(others)
    return 6371.0088 * np.arctan2(
        np.linalg.norm(np.cross(targets - origin, origin), axis=1), targets @ origin
    )


@pytest.mark.parametrize(
    ("space", "distances"),
    [
        (flat, lambda point, others: np.hypot(*(others - point).T)),
        (globe, great_circle),
    ],
)
def test_multilevel_distance_sums_match_brute_force(spark, space, distances):
    rng = np.random.default_rng(5)
    groups = {
        "town": brute_force.town(40_000, 9),
        "street": [(30.0, lon) for lon in rng.uniform(160, 160.1, 9000)],
        "pole": rng.uniform([89.9, -180], [90, 180], (9000, 2)),
        "antipodes": brute_force.town(9000, 3, 60.0, 180.0, 4.0)
        + brute_force.town(3000, 4, -60.0, 0.0, 4.0),
        "few": [(1.0, 2.0), (1.5, 2.0)],
    }
    pdf = pd.concat(
        pd.DataFrame(points, columns=["lat", "lon"]).assign(g=name)
        for name, points in groups.items()
    )
    pdf = pdf.assign(probe=np.arange(len(pdf)), weight=rng.integers(1, 5, len(pdf)))
    members_df = checkpoint(spark.createDataFrame(pdf))
    probes_df = members_df.where("probe % 97 = 0 or g = 'few'").drop("weight")
    partial_sums_df = distance_sums(
        probes_df, members_df, ["g"], space, MULTILEVEL, capacity=1024
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("mass", "total", "squares")]
    actual = records(partial_sums_df.groupBy(*probes_df.columns).agg(*agg_exprs))

    assert len(actual) == probes_df.count()
    by_group = {
        name: (group[["lat", "lon"]].to_numpy(), group.weight.to_numpy())
        for name, group in pdf.groupby("g")
    }
    for row in actual:
        points, weight = by_group[row["g"]]
        distance = distances((row["lat"], row["lon"]), points)
        expected = [weight.sum(), weight @ distance, weight @ distance**2]
        assert [row["mass"], row["total"], row["squares"]] == pytest.approx(
            expected, rel=1e-11
        )
