"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from hubscape.operators.groups import TASK_ROWS, broadcast_if_small
from hubscape.sources.outputs import Output
from hubscape.sources.tables import read_table
from hubscape.sources.upserts import UpsertTable
from hubscape.streaming import demand, places
from hubscape.streaming.runner import await_queries, read_stream
from tests import awkward_tables
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    records,
    query_sql_records,
    write_rows,
    write_tables,
)

TABLES = awkward_tables.all_tables()
NUM_PARTS = 3


def write_input_parts(input_dir, tables, parts) -> str:
    """Randomly split each table into ``NUM_PARTS`` parts and write the requested ones as Parquet files."""
    write_rows(
        input_dir / "crawl_categories.parquet",
        "crawl_categories",
        TABLES["crawl_categories"],
    )
    for table in tables:
        rows = random.Random(table).sample(TABLES[table], len(TABLES[table]))
        for part in parts:
            write_rows(
                input_dir / f"{table}.parquet" / f"part-{part}.parquet",
                table,
                rows[part::NUM_PARTS],
            )
    return str(input_dir)


def run_until_crash_before_commit(job, *args) -> None:
    """Simulate a worst-case crash: the second batch is written but not yet committed to the query checkpoint."""
    original_merge = UpsertTable.merge

    def merge_then_crash(table, changes, label):
        original_merge(table, changes, label)
        if label == "batch-1":
            raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(UpsertTable, "merge", merge_then_crash)
        job(*args)


@pytest.mark.parametrize(
    ("job", "tables", "definition"),
    [
        (demand.orders_hourly_stream, ["delivery_orders"], "orders_hourly_stream"),
        (demand.demand_mart_stream, ["delivery_orders", "weather_obs"], "demand_mart"),
        (places.store_harvest_stream, ["crawl_listings"], "store_harvest"),
        (places.geocode_cache_stream, ["geocode_replies"], "geocode_cache_stream"),
    ],
)
def test_restart_processes_late_files_exactly_once(
    spark, awkward_dir, tmp_path, job, tables, definition
):
    output_dir = str(tmp_path / "out")
    run_until_crash_before_commit(
        job,
        spark,
        write_input_parts(tmp_path / "in", tables, range(NUM_PARTS - 1)),
        output_dir,
    )
    result_df = job(
        spark, write_input_parts(tmp_path / "in", tables, [NUM_PARTS - 1]), output_dir
    )
    assert_same_rows(records(result_df), query_sql_records(awkward_dir, definition))
    assert not spark.streams.active
    if job is demand.orders_hourly_stream:
        assert (
            spark.read.parquet(
                Output(spark, output_dir)["live_order_quarantine"].path
            ).count()
            == 13
        )


def test_alerts_are_emitted_exactly_once_across_restart(spark, awkward_dir, tmp_path):
    args = (
        spark,
        write_input_parts(tmp_path / "in", ["delivery_orders"], range(NUM_PARTS)),
        str(tmp_path / "out"),
    )
    run_until_crash_before_commit(demand.surge_alert_stream, *args)
    assert_same_rows(
        records(demand.surge_alert_stream(*args)),
        query_sql_records(awkward_dir, "surge_alert_stream"),
    )


def test_rejects_malformed_alert_start_date(spark, awkward_dir):
    with pytest.raises(ValueError, match="2021-4-1"):
        demand.surge_alert_stream(spark, awkward_dir, alerts_from="2021-4-1")


def test_batch_with_only_invalid_rows_is_noop(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        delivery_orders=TABLES["delivery_orders"][-3:],
        weather_obs=[(1, None, "")],
    )
    assert demand.demand_mart_stream(spark, input_dir).isEmpty()


def test_orders_appear_in_mart_only_after_matching_weather_arrives(
    spark, awkward_dir, tmp_path
):
    input_dir = write_input_parts(
        tmp_path / "in", ["delivery_orders"], range(NUM_PARTS)
    )
    (tmp_path / "in" / "weather_obs.parquet").mkdir()
    assert demand.demand_mart_stream(spark, input_dir, str(tmp_path / "out")).isEmpty()
    write_input_parts(tmp_path / "in", ["weather_obs"], range(NUM_PARTS))
    result_df = demand.demand_mart_stream(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(records(result_df), query_sql_records(awkward_dir, "demand_mart"))


def test_running_query_retracts_listings_when_earlier_category_arrives(
    spark, awkward_dir, tmp_path
):
    output = Output(spark, str(tmp_path / "out"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    listings_df = read_stream(spark, str(landing_dir), "crawl_listings")
    query = places.start_store_list_query(
        listings_df,
        read_table(spark, awkward_dir, "crawl_categories"),
        output,
        "0 seconds",
    )
    try:
        for listing_id, (category, expected_ids) in enumerate(
            [("국수", {0}), ("국수", {0, 1}), ("죽", {2}), ("만두", {2})]
        ):
            write_rows(
                tmp_path / "card.parquet",
                "crawl_listings",
                [(listing_id, "구", category, 7, "가게", "어느 구")],
            )
            (tmp_path / "card.parquet").rename(landing_dir / f"{listing_id}.parquet")
            query.processAllAvailable()
            assert {
                row["listing_id"]
                for row in records(places.store_list_table(output).read())
            } == expected_ids
    finally:
        query.stop()


def test_large_batch_merge_limits_rows_per_task_with_one_shuffle_partition(
    spark, tmp_path
):
    session = spark.newSession()
    row_count = TASK_ROWS + 50_000
    session.conf.set("spark.sql.shuffle.partitions", 1)
    source_dfs = {
        "delivery_orders": session.range(row_count).selectExpr(
            "'2021-03-01' as order_date",
            "int(id % 24) as order_hour",
            "'north' as province",
            "string(id div 24) as district",
            "2L as order_count",
        ),
        "weather_obs": session.range(24).selectExpr(
            "id as obs_id",
            "'north' as province",
            "printf('2021-03-01 %02d:00', id) as observed_at",
            "5d as temp_c",
        ),
    }
    for name, df in source_dfs.items():
        df.write.parquet(str(tmp_path / name))
    output = Output(session, str(tmp_path))
    await_queries(
        demand.start_mart_query(
            *(read_stream(session, str(tmp_path / name), name) for name in source_dfs),
            output,
        )
    )
    assert demand.read_live_mart(output).groupBy(
        "demand", "temp_c"
    ).count().collect() == [(2, 5.0, row_count)]
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "live_mart").rglob("*.parquet")
        )
        <= TASK_ROWS
    )


def test_batch_shuffles_only_affected_stored_hours_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    session = spark.newSession()
    original_merge = UpsertTable.merge
    plans = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def capture_plan_and_merge(table, changes, label):
        plans.append(changes._jdf.queryExecution().executedPlan().toString())
        original_merge(table, changes, label)

    monkeypatch.setattr(UpsertTable, "merge", capture_plan_and_merge)
    monkeypatch.setattr(demand, "tasks_for", lambda row_count: 3)
    input_dir = write_input_parts(
        tmp_path / "in", ["delivery_orders", "weather_obs"], range(NUM_PARTS)
    )
    result_df = demand.demand_mart_stream(session, input_dir, str(tmp_path / "out"))
    assert_same_rows(records(result_df), query_sql_records(awkward_dir, "demand_mart"))
    # One shuffle each for the incoming rows, the stored rows and the keys of the affected hours.
    assert plans[-1].count("Exchange hashpartitioning") == 3
    assert "SortMergeJoin" not in plans[-1]


@pytest.mark.parametrize("too_many_hours", [False, True])
def test_multi_task_merge_preserves_edge_case_rows_and_unaffected_hours(
    spark, tmp_path, monkeypatch, too_many_hours
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(demand, "tasks_for", lambda row_count: 3)
    if too_many_hours:
        monkeypatch.setattr(
            demand,
            "broadcast_if_small",
            lambda df: broadcast_if_small(df, limit_bytes=0),
        )

    def make_order_row(hour, province, district, order_count):
        return "2021-03-01", hour, "soup", province, district, order_count

    def make_weather_row(obs_id, province, hour, temp_c):
        return obs_id, province, f"2021-03-01 {hour:02d}:00", temp_c

    batches = [
        (
            [
                make_order_row(1, "p", "a", 2),
                make_order_row(1, "p", "", None),
                make_order_row(2, "p", "a", 1),
                make_order_row(3, "p", "a", 4),
            ],
            [
                make_weather_row(5, "p", 1, 10.0),
                make_weather_row(None, "p", 2, 20.0),
                make_weather_row(9, None, 3, 30.0),
            ],
        ),
        (
            [
                make_order_row(7, "p", "a", 1),
                make_order_row(1, "p", None, 50),
                make_order_row(3, None, "a", 50),
            ],
            [],
        ),
        ([], []),
        ([make_order_row(1, "p", "a", 2)] * 2, [make_weather_row(5, "p", 1, 3.0)]),
        ([], [make_weather_row(4, "p", 1, 40.0), make_weather_row(5, "p", 3, None)]),
    ]
    tables = ("delivery_orders", "weather_obs")
    output = Output(session, str(tmp_path / "out"))
    for batch_index, batch in enumerate(batches):
        for table, rows in zip(tables, batch):
            write_rows(
                tmp_path / f"{table}.parquet" / f"part-{batch_index}.parquet",
                table,
                rows,
            )
        streams = (
            read_stream(session, f"{tmp_path}/{table}.parquet", table)
            for table in tables
        )
        await_queries(demand.start_mart_query(*streams, output))
    actual = (
        demand.read_live_mart(output)
        .select("order_hour", "district", "demand", "temp_c")
        .collect()
    )
    # A weather observation with a null ID still matches orders in its hour, but contributes no measurements.
    assert sorted(actual) == [
        (1, "", 0, 10.0),
        (1, "a", 6, 10.0),
        (2, "a", 1, None),
        (3, "a", 4, None),
    ]
