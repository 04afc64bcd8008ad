import random
from datetime import date
from itertools import combinations

import pyarrow.parquet as pq

from hubscape.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    clashing_columns_preserved,
    random_text,
    make_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, group_rows, records

POINT_SCHEMA = "id bigint, x double, y double, bytes bigint, copy_of bigint"


def leaves_by_sorting(points: list[tuple], num_leaves: int) -> list[set]:
    """Return the point IDs in each leaf of a reference k-d tree built by sorting. Both coordinates must span [0, 1]."""
    if num_leaves == 1:
        return [{point[0] for point in points}]
    widths = [
        max(point[axis] for point in points) - min(point[axis] for point in points)
        for axis in (1, 2)
    ]
    points = sorted(points, key=lambda point: point[1 + (widths[1] > widths[0])])
    target_bytes = sum(point[3] for point in points) * (num_leaves // 2) / num_leaves
    split = min(
        range(len(points), 0, -1),
        key=lambda end: abs(sum(point[3] for point in points[:end]) - target_bytes),
    )
    return leaves_by_sorting(points[:split], num_leaves // 2) + leaves_by_sorting(
        points[split:], num_leaves - num_leaves // 2
    )


def test_shards_match_reference_kd_tree_leaves(spark):
    rng = random.Random(0)
    points = [(0, 0.0, 0.0, 5, 0), (1, 1.0, 1.0, 5, 0)]
    points += [
        (point_id, rng.random() ** 2, rng.random(), rng.randint(1, 999), 0)
        for point_id in range(2, 500)
    ]
    shards = group_rows(
        records(
            assign_shards(
                make_df(spark, points, POINT_SCHEMA), ["x", "y"], "bytes", shards=7
            )
        ),
        "shard",
    )
    assert [
        {row["id"] for row in shards[(shard,)]} for shard in range(7)
    ] == leaves_by_sorting(points, 7)
    assert all(
        sorted(row["slot"] for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    for left, right in combinations((shards[(shard,)] for shard in range(7)), 2):
        assert any(
            max(row[axis] for row in left) <= min(row[axis] for row in right)
            for axis in "xy"
        )


def test_small_groups_are_colocated_and_oversized_group_is_split_evenly(spark):
    points = [
        (point_id, point_id % 3, 0.5, 10, point_id // 3 if point_id < 1500 else -1)
        for point_id in range(2400)
    ]
    points_df = make_df(spark, points, POINT_SCHEMA)
    actual = records(
        assign_shards(
            points_df, ["x", "y"], "bytes", target_bytes=6000, group="copy_of"
        )
    )
    assert sorted(group_rows(actual, "shard")) == [(0,), (1,), (2,), (3,)]
    assert all(
        abs(len(shard) - 600) <= 3 for shard in group_rows(actual, "shard").values()
    )
    shard_counts = {
        group: len({row["shard"] for row in rows})
        for (group,), rows in group_rows(actual, "copy_of").items()
    }
    assert shard_counts.pop(-1) > 1 and set(shard_counts.values()) == {1}
    assert_same_rows(
        records(
            assign_shards(
                points_df.repartition(5), ["x", "y"], "bytes", 4, group="copy_of"
            )
        ),
        actual,
    )


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    rows = [
        (doc_id, random_text(doc_id, 20), f"site{doc_id % 2}") for doc_id in range(200)
    ]
    rows += [(None, None, None), (200, "", "site0"), rows[0]]
    docs_df = with_clashing_columns(
        make_df(spark, rows, f"{DOCUMENT_SCHEMA}, source string"), "shard"
    )
    write_shards(
        docs_df, str(tmp_path / "shards"), ["source", "doc_id"], target_bytes=8000
    )
    files = [
        pq.ParquetFile(path).read().to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert len(files) == 4 and all(
        [row["slot"] for row in file] == list(range(len(file))) for file in files
    )
    written_rows = [row for file in files for row in file]
    assert sorted(
        str((row["doc_id"], row["text"], row["source"])) for row in written_rows
    ) == sorted(map(str, rows))
    assert clashing_columns_preserved(written_rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None),
        (float("nan"), date(2021, 1, 1), None, 10**12),
        (float("inf"), None, None, 0),
    ]
    rows += [(-1.0, date(2025, 1, 1), None, 3)] * 2
    metadata_df = make_df(
        spark, rows, "x double, day date, unknown string, bytes bigint"
    )
    actual = records(
        assign_shards(metadata_df, ["x", "day", "unknown"], "bytes", shards=8)
    )
    assert len({(row["shard"], row["slot"]) for row in actual}) == 5 and all(
        0 <= row["shard"] < 8 for row in actual
    )
    assert records(assign_shards(metadata_df.limit(0), ["x"], "bytes", shards=8)) == []
