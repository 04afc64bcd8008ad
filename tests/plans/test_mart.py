import codecs
import math
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hubscape.operators.groups import TASK_ROWS
from hubscape.plans import features, mart, orders
from hubscape.sources.outputs import Output
from hubscape.sources.upserts import UpsertTable
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    failing_on_call,
    group_rows,
    records,
    query_sql_records,
    write_rows,
    write_tables,
)


def test_build_writes_mart_and_quarantines_invalid_rows(
    spark, awkward_dir, tmp_path, caplog
):
    for _ in range(2):
        mart_rows = records(mart.demand_mart_build(spark, awkward_dir, str(tmp_path)))
    output = Output(spark, str(tmp_path))
    assert_same_rows(mart_rows, query_sql_records(awkward_dir, "demand_mart"))
    assert_same_rows(records(mart.read_mart(output["mart"])), mart_rows)
    outcomes = {
        name: Counter(
            row["outcome"] for row in records(output[f"{name}_quarantine"].read_table())
        )
        for name in ("order", "weather")
    }
    assert outcomes["order"] == {
        "bad_date": 6,
        "bad_hour": 4,
        "no_place": 2,
        "negative_count": 1,
    }
    assert outcomes["weather"] == {"bad_time": 4, "no_place": 1}
    assert f"demand mart: {len(mart_rows)} rows" in caplog.text


def test_export_has_utf8_bom_and_is_read_from_fallback_path(
    spark, awkward_dir, tmp_path
):
    exported = records(
        mart.district_mart_export(
            spark, awkward_dir, str(tmp_path), district="누리솔구 "
        )
    )
    export_dir = Output(spark, str(tmp_path))["district_mart"].current()
    header = (
        codecs.BOM_UTF8
        + "날짜,시간,요일,기온,강수량,적설,시도,시군구,업종,주문건수\n".encode()
    )
    assert {
        file.read_bytes()[: len(header)] for file in Path(export_dir).glob("*.csv")
    } == {header}
    assert {row["district"] for row in exported} == {"누리솔구 "}
    assert_same_rows(
        records(mart.read_mart_export(spark, str(tmp_path / "absent"), export_dir)),
        exported,
    )


def test_district_filter_is_pushed_down_to_scan(spark, tiny_dir, capsys):
    mart.demand_mart(spark, tiny_dir).filter("district = 'x'").explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(district,x)" in plan
        and "category" not in plan
        and "received_at" not in plan
    )


def test_mart_and_features_handle_missing_visibility_table(spark, tmp_path):
    for table in ("delivery_orders", "weather_obs"):
        write_rows(
            tmp_path / f"{table}.parquet", table, awkward_tables.demand_tables()[table]
        )
    data_dir = str(tmp_path)
    assert_same_rows(
        records(mart.demand_mart_visibility(spark, data_dir)),
        records(mart.demand_mart(spark, data_dir)),
    )
    assert (
        len(features.feature_names(features.demand_features_extended(spark, data_dir)))
        == 32
    )


def test_interrupted_merge_applies_each_load_exactly_once(spark, awkward_dir, tmp_path):
    with failing_on_call(UpsertTable, "merge", 3):
        mart.demand_mart_merge(spark, awkward_dir, str(tmp_path))
    labels = mart.merged_mart_table(Output(spark, str(tmp_path))).labels()
    assert len(labels) == 2 and any(label.startswith("2021-03") for label in labels)
    merged_df = mart.demand_mart_merge(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        records(merged_df), query_sql_records(awkward_dir, "demand_mart_merge")
    )


def test_changed_load_replaces_previously_merged_version(spark, tmp_path):
    weather = [(day, "P", f"2021-01-0{day} 12:00", 1.0) for day in (5, 6)]

    def run_merge(*reports) -> list[tuple]:
        rows = [
            (f"2021-01-0{day}", 12, "c", "P", "D", n, datetime(2021, month, 9))
            for day, n, month in reports
        ]
        data_dir = write_tables(
            tmp_path / "in", delivery_orders=rows, weather_obs=weather
        )
        merged_df = mart.demand_mart_merge(spark, data_dir, str(tmp_path / "out"))
        return sorted(
            map(
                tuple,
                merged_df.select(
                    "demand", "loads", "first_demand", "last_load"
                ).collect(),
            )
        )

    assert run_merge((5, 5, 1)) == [(5, 1, 5, "2021-01")]
    assert run_merge((5, 5, 1), (5, 7, 1), (6, 2, 1), (5, 100, 2)) == [
        (2, 1, 2, "2021-01"),
        (112, 2, 12, "2021-02"),
    ]
    assert (
        run_merge((5, 5, 1), (5, 100, 2))
        == run_merge((5, 100, 2))
        == [(105, 2, 5, "2021-02")]
    )
    assert (
        len(mart.merged_mart_table(Output(spark, str(tmp_path / "out"))).labels()) == 4
    )


def test_date_range_read_prunes_month_partitions(spark, tiny_dir, tmp_path):
    mart_df = mart.demand_mart_build(spark, tiny_dir, str(tmp_path))
    filtered_df = mart.read_mart(
        Output(spark, str(tmp_path))["mart"], (date(2021, 2, 20), date(2021, 3, 5))
    )
    assert (
        len(filtered_df.collect())
        == mart_df.filter("order_date between '2021-02-20' and '2021-03-05'").count()
    )
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 2


def test_current_pointer_resolves_to_latest_export_only(spark, awkward_dir, tmp_path):
    for district in ("누리솔구 ", "누리솔구"):
        exported_count = mart.district_mart_export(
            spark, awkward_dir, str(tmp_path), district
        ).count()
    export_dir = (
        tmp_path
        / "district_mart"
        / (tmp_path / "district_mart" / "CURRENT").read_text()
    )
    assert (
        sum(
            len(file.read_bytes().splitlines()) - 1 for file in export_dir.glob("*.csv")
        )
        == exported_count
    )


def test_holdout_is_uniform_20_percent_sample_per_area(spark, data_dir):
    rows = records(features.holdout_split(spark, data_dir))

    def count_test_rows(group) -> int:
        return sum(row["split"] == "test" for row in group)

    assert all(
        count_test_rows(area) == -(-len(area) // 5)
        for area in group_rows(rows, "province", "district").values()
    )
    dated = [
        {
            **row,
            "weekday": row["order_date"].weekday(),
            "month": row["order_date"].month,
        }
        for row in rows
    ]
    for group in (
        group
        for key in ("order_hour", "weekday", "month")
        for group in group_rows(dated, key).values()
    ):
        assert abs(
            count_test_rows(group) / len(group) - count_test_rows(rows) / len(rows)
        ) <= 2 / math.sqrt(len(group))
    assert_same_rows(records(features.holdout_split(spark, data_dir)), rows)
    reseeded_df = features.holdout_split(spark, data_dir, seed=1)
    assert not reseeded_df.exceptAll(features.holdout_split(spark, data_dir)).isEmpty()


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    hourly_groups = group_rows(
        query_sql_records(data_dir, "orders_hourly"), "province", "order_hour"
    )
    estimates = records(orders.demand_quantiles_approx(spark, data_dir))
    assert len(estimates) == 5 * len(hourly_groups)
    for row in estimates:
        values = [
            record["demand"]
            for record in hourly_groups[row["province"], row["order_hour"]]
        ]
        rank = row["percent"] / 100 * len(values)
        tolerance = 0.005 * len(values) + 1
        assert row["n"] == len(values) and row["estimate"] in values
        assert sum(value < row["estimate"] for value in values) <= rank + tolerance
        assert sum(value <= row["estimate"] for value in values) >= rank - tolerance


def test_large_single_month_merge_limits_rows_per_task(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    day = date(2021, 3, 1)
    row_count = TASK_ROWS + 50_000
    hourly_df = spark.range(row_count).selectExpr(
        "'north' as province",
        "string(id div 24) as district",
        f"date '{day}' as order_date",
        "int(id % 24) as order_hour",
        "2L as demand",
        *(f"0d as {measure}" for measure in ("temp_c", "rain_mm", "snow_cm")),
    )
    for load in ("2021-03", "2021-04"):
        mart.merge_load(
            mart.merged_mart_table(output),
            mart.to_mart_schema(hourly_df),
            load,
            "first",
            (day, day),
        )
    assert mart.read_merged_mart(output).groupBy(
        "demand", "loads"
    ).count().collect() == [(4, 2, row_count)]
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= TASK_ROWS
    )
