import numpy as np
import pytest

from hubscape.llm.kmeans_tree import build_tree
from hubscape.llm.vector_search import VectorIndex, build_index
from hubscape.sources.outputs import Output
from tests.llm.support import make_df, with_clashing_columns
from tests.support import group_rows, records

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Generate loosely clustered vectors, a third of which are identical."""
    rng = np.random.default_rng(0)
    vectors = (2 * rng.normal(size=(30, 16)))[rng.integers(30, size=3000)] + rng.normal(
        size=(3000, 16)
    )
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(np.float64)


@pytest.fixture(scope="module")
def rows(spark, vectors):
    return make_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)


@pytest.fixture(scope="module")
def index(rows):
    return build_index(rows, max_sample=1500, branching=4, leaf_size=16, block_rows=300)


def brute_force_neighbours(vectors: np.ndarray, query_id: int) -> list[int]:
    ranked_ids = np.argsort(
        np.linalg.norm(vectors - vectors[query_id], axis=1), kind="stable"
    )
    return ranked_ids[ranked_ids != query_id][:10].tolist()


def ranked_ids_by_query(neighbours: list[dict]) -> dict[int, list[int]]:
    by_query = group_rows(sorted(neighbours, key=lambda row: row["rank"]), "query_id")
    return {
        query_id: [row["vec_id"] for row in results]
        for (query_id,), results in by_query.items()
    }


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once(vectors):
    tree, num_leaves = build_tree(vectors, branching=4, leaf_size=16, seed=0)
    for vector, assigned_leaf in zip(vectors[:20], tree.leaves_of(vectors[:20])):
        visit_order = list(tree.best_bins(vector))
        assert visit_order[0] == assigned_leaf and sorted(visit_order) == list(
            range(num_leaves)
        )


def test_exhaustive_search_matches_brute_force_and_breaks_ties_by_lowest_id(
    index, rows, vectors
):
    actual = ranked_ids_by_query(
        records(
            index.nearest(rows.filter("vec_id % 50 = 0"), 10, len(index.leaf_sizes))
        )
    )
    assert actual == {
        query_id: brute_force_neighbours(vectors, query_id)
        for query_id in range(0, 3000, 50)
    }


def test_calibrated_recall_generalizes_while_visiting_a_fraction_of_leaves(
    index, rows, vectors
):
    calibration = index.calibrate(rows.filter("vec_id % 2 = 1"), 10, recall=0.95)
    assert calibration.recall >= 0.95 and calibration.visits < len(index.leaf_sizes) / 4
    actual = records(
        index.nearest(rows.filter("vec_id % 10 = 0"), 10, calibration.visits)
    )
    hits = [
        len({*ids} & {*brute_force_neighbours(vectors, query_id)})
        for query_id, ids in ranked_ids_by_query(actual).items()
    ]
    assert len(actual) == 3000 and np.mean(hits) >= 9.3
    distances = [
        np.linalg.norm(vectors[row["query_id"]] - vectors[row["vec_id"]])
        for row in actual
    ]
    assert [row["score"] for row in actual] == pytest.approx(distances, rel=1e-14)


def test_saved_index_returns_same_neighbours(spark, index, rows, tmp_path):
    index.save(Output(spark, str(tmp_path)))
    loaded = VectorIndex.load(Output(spark, str(tmp_path)))
    queries_df = rows.filter("vec_id % 50 = 0")
    assert list(loaded.tree.rows()) == list(index.tree.rows()) and np.array_equal(
        loaded.leaf_sizes, index.leaf_sizes
    )
    assert ranked_ids_by_query(
        records(loaded.nearest(queries_df, 10, 2))
    ) == ranked_ids_by_query(records(index.nearest(queries_df, 10, 2)))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 9.0]),
        (3, [3.0, 1.0]),
        (None, [3.0, 0.0]),
    ]
    vectors_df = with_clashing_columns(
        make_df(spark, [*rows, *enumerate(invalid_vectors, 10)], VECTOR_SCHEMA),
        "leaf",
        "score",
    )
    actual = records(build_index(vectors_df, leaf_size=1).search(vectors_df))
    assert ranked_ids_by_query(actual) == {1: [3, 2], 2: [3, 1], 3: [1, 2]}
    assert sorted(row["score"] for row in actual if row["query_id"] == 1) == [1, 5]


def test_empty_index_returns_no_neighbours(spark, tmp_path):
    empty_index = build_index(make_df(spark, [], VECTOR_SCHEMA))
    assert (
        records(empty_index.search(make_df(spark, [(1, [1.0])], VECTOR_SCHEMA))) == []
    )
    empty_index.save(Output(spark, str(tmp_path)))
    assert VectorIndex.load(Output(spark, str(tmp_path))).entries.isEmpty()
