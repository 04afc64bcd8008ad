"""End-to-end tests that run the jobs using only tables imported from CSV files."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest

from hubscape.plans import (
    footfall,
    geocode_calls,
    housing,
    imports,
    ingest,
    mart,
    orders,
    store_hubs,
)
from hubscape.sources.outputs import Output
from hubscape.sources.tables import read_table
from tests.support import assert_same_rows, records

WEATHER_HEADER = "지점명,일시,기온(°C),강수량(mm),적설(cm)\n"

# Listed in delivery order.
FILES = {
    "orders/march.csv": "2021-03-02,12,죽,가도,솔구,4\n2021-03-02,12,국수,가도,솔구,3\n".encode(),
    "weather/z_first.csv": f"{WEATHER_HEADER}가도,2021-03-02 11:00,1,,\n가도,2021-03-02 12:00,2,,\n".encode(
        "cp949"
    ),
    "weather/a_corrected.csv": f"{WEATHER_HEADER}가도,2021-03-02 12:00,8.5,1,\n".encode(
        "cp949"
    ),
    "visibility/march.csv": "지점명,일시,시정(10m)\n가도,2021-03-02 12:00,900\n".encode(),
    "stores/list.csv": "가게명,주소\n하나,가도 솔구 별동 길 1 2층\n둘,가도 솔구 별동 길 2\n".encode(
        "cp949"
    ),
    "apartments/register.csv": "주소,세대수\n가도 솔구 별동 길 3,120\n".encode(),
    "footfall/flow_202103_4120.csv": "ETL_YMD, CTY_NM,A_CNT\n20210301,솔구,10\n".encode(),
    "footfall/flow_202203.csv": "ETL_YMD,CTY_NM,A_CNT,B_CNT\n20220301,솔구,15,5\n".encode(),
    "footfall/flow_202303.csv": "ETL_YMD,CTY_NM,B_CNT\n20230301,솔구,30\n".encode(),
    "footfall/t21_flow_202403.csv": "ETL_YMD,CTY_NM,A_CNT\n20240301,솔구,20\n20240301,솔구,20\n".encode(),
}


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("import")
    for mtime, (name, content) in enumerate(FILES.items(), 1_700_000_000):
        path = base_dir / "csv" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))
    imports.delivery_import(
        spark, str(base_dir / "csv"), str(base_dir / "out"), latest_year=2024
    )
    return Output(spark, str(base_dir / "out"))["tables"].current()


def test_mart_uses_latest_weather_delivery(spark, imported):
    (row,) = records(mart.demand_mart_visibility(spark, imported))
    assert tuple(row.values()) == (
        date(2021, 3, 2),
        12,
        "화요일",
        8.5,
        1.0,
        0.0,
        "가도",
        "솔구",
        "음식",
        7,
        900.0,
    )


def test_reimport_without_multiline_produces_same_tables_and_uses_file_mtimes(
    spark, imported, tmp_path
):
    imports.delivery_import(
        spark,
        str(Path(imported).parents[2] / "csv"),
        str(tmp_path),
        2024,
        multiline=False,
    )
    reimport_dir = Output(spark, str(tmp_path))["tables"].current()
    for table in Path(imported).glob("*.parquet"):
        assert_same_rows(
            *(
                records(spark.read.parquet(f"{data_dir}/{table.name}"))
                for data_dir in (imported, reimport_dir)
            )
        )
    reports = records(read_table(spark, reimport_dir, "delivery_orders"))
    assert {row["received_at"] for row in reports} == {
        datetime(2023, 11, 14, 22, 13, 20)
    }


def test_footfall_projection_supports_custom_latest_year(spark, imported):
    expected_row = {
        "district": "솔구",
        "etl_ymd": "20250301",
        "time_cd": None,
        "a_cnt": 25.0,
        "b_cnt": None,
    }
    assert (
        records(footfall.footfall_projection(spark, imported, latest_year=2024))
        == [expected_row] * 2
    )


def test_hub_placement_uses_logged_geocoder_responses(spark, imported):
    def fake_geocoder(address, timeout):
        return f'{{"addresses":[{{"x":"160.00{address[-1]}","y":"30"}}]}}'

    response_log_path = f"{imported}/geocode_replies.parquet"
    geocode_calls.geocode_service_calls(
        spark, imported, geocoder=fake_geocoder, reply_log=response_log_path
    )
    assert [
        hub["stores"]
        for hub in records(store_hubs.store_hub_placement(spark, imported))
    ] == [2]
    assert [
        row["lon"] for row in records(housing.apartment_geocode(spark, imported))
    ] == [160.003]


def test_import_from_files_table_keeps_all_records_with_unique_ids(
    spark, small_dir, tmp_path
):
    row_counts = dict(
        map(
            dict.values,
            records(imports.delivery_import(spark, small_dir, str(tmp_path))),
        )
    )
    stores_df = read_table(
        spark, Output(spark, str(tmp_path))["tables"].current(), "store_directory"
    )
    assert (
        row_counts["store_directory"]
        == ingest.store_csv_ingest(spark, small_dir).count()
    )
    assert (
        row_counts["store_directory"] == stores_df.select("entry_id").distinct().count()
    )
    assert all(row_counts.values())
    report_df = orders.order_reject_report(
        spark, Output(spark, str(tmp_path))["tables"].current()
    )
    assert report_df.filter("late_reports > 0").isEmpty()


def test_import_rejects_directory_without_feeds(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="none of the folders"):
        imports.delivery_import(spark, str(tmp_path))
