import pytest

from hubscape.session import checkpoint
from tests import brute_force


@pytest.fixture(scope="session")
def places():
    return brute_force.edge_case_points()


@pytest.fixture(scope="session")
def all_points(places):
    return {
        point_id: point
        for points in places.values()
        for point_id, point in points.items()
    }


@pytest.fixture(scope="session")
def points(spark, places):
    rows = [
        (name, point_id, *point)
        for name, group in places.items()
        for point_id, point in group.items()
    ]
    return checkpoint(
        spark.createDataFrame(rows, "place string, id bigint, lat double, lon double")
    )
