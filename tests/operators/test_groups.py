from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubscape.operators.groups import (
    broadcast_if_small,
    lookup_join,
    split_into_blocks,
    top_rows,
    with_group_totals,
)
from hubscape.operators.numbering import with_running_offset
from hubscape.operators.quantiles import exact_quantiles
from hubscape.operators.substrings import join_on_substring
from hubscape.session import checkpoint
from tests.support import assert_same_rows, records


@contextmanager
def settings(spark, values):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def final_plan(df, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) as key", "uuid() as load"
    )


def test_with_group_totals_uses_skew_join_for_hot_key(spark, skewed, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        joined_df = with_group_totals(skewed, ["key"], size=F.count("*"))
        assert "skew=true" in final_plan(joined_df, capsys)
        assert joined_df.filter("size = 30000").count() == 30_000


def test_lookup_join_rejects_mismatched_key_types(skewed):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(skewed, skewed.selectExpr("int(key) as key"), ["key"])


def test_top_rows_applies_limit_before_shuffle(skewed, capsys):
    plan = final_plan(
        top_rows(skewed, ["key"], ["id"], 1000).filter("key = -1"), capsys
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_broadcast_if_small_respects_size_limit(spark, skewed, capsys):
    keys_df = spark.range(1000).toDF("key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in final_plan(
            skewed.join(broadcast_if_small(keys_df), "key"), capsys
        )
        assert "Broadcast" not in final_plan(
            skewed.join(broadcast_if_small(keys_df, limit_bytes=100), "key"), capsys
        )


def test_split_into_blocks_bounds_block_size_and_joins_each_pair_once(spark):
    left_df = spark.range(900).selectExpr("id as a", "if(id < 600, 0, id % 50) as key")
    right_df = spark.range(500).selectExpr("id as b", "if(id < 300, 0, id % 70) as key")
    left_blocks_df, right_blocks_df, join_keys = split_into_blocks(
        left_df, right_df, ["key"], 50
    )
    for blocks_df in (left_blocks_df, right_blocks_df):
        assert blocks_df.groupBy(*join_keys).count().agg(F.max("count")).first()[0] < 80
    pairs_df = left_blocks_df.join(right_blocks_df, join_keys).select("a", "b")
    assert (
        pairs_df.count()
        == pairs_df.distinct().count()
        == left_df.join(right_df, "key").count()
    )


@pytest.mark.parametrize("capacity", [100_000, 300], ids=["direct", "narrowed"])
def test_exact_quantiles_match_numpy(spark, capacity):
    rng = np.random.default_rng(2)
    groups = {
        "signed": rng.normal(0, 5, 3000),
        "huddled": np.append(1 + rng.random(3000) * 1e-9, [1e9, 0, 0]),
        "repeated": rng.integers(0, 900, 4001).astype(float),
        "single": np.array([4.5]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    quantiles = {"least": 0.0, "q1": 0.25, "p90": 0.9, "most": 1.0}
    value_counts_df = checkpoint(
        spark.createDataFrame(rows, "g string, v double").groupBy("g", "v").count()
    )
    actual_df = exact_quantiles(value_counts_df, ["g"], "v", quantiles, capacity)
    expected = [
        {
            "g": name,
            "n": len(values),
            **{key: float(np.quantile(values, q)) for key, q in quantiles.items()},
        }
        for name, values in groups.items()
    ]
    assert_same_rows(records(actual_df), expected, 1e-14)


def test_running_offset_accumulates_across_range_partitions(spark):
    keys = np.random.default_rng(4).permutation(500).tolist()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = spark.createDataFrame([(key,) for key in keys], "key int")
        actual = records(with_running_offset(df, "key", F.expr("key % 4"), "offset"))
    assert_same_rows(
        actual, [{"key": key, "offset": sum(i % 4 for i in range(key))} for key in keys]
    )


def test_join_on_substring_matches_literal_text_at_any_position(spark):
    texts = [
        "솔구 솔구 동",
        "a.c\nabc",
        "",
        None,
        "x" * 5000 + "끝 동네",
        "😀😀구",
        "ABC",
        "ab",
    ]
    phrases = [
        "솔구",
        "솔구",
        "구",
        "a.c",
        "c\na",
        "abc",
        "abcd",
        "ab",
        "끝 동네",
        "😀구",
        " ",
        "",
        None,
        "x" * 300,
        "x" * 40 + "y",
    ]
    actual_df = join_on_substring(
        spark.createDataFrame(list(enumerate(texts)), "id int, text string"),
        "id",
        "text",
        spark.createDataFrame([(phrase,) for phrase in phrases], "phrase string"),
        "phrase",
    )
    expected = [
        {"id": text_id, "text": text, "phrase": phrase}
        for text_id, text in enumerate(texts)
        for phrase in set(phrases)
        if text and phrase and phrase in text
    ]
    assert_same_rows(records(actual_df), expected)
