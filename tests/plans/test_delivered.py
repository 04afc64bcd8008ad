"""Test the jobs that read delivered files against a plain Python reference parser."""

import codecs
import csv
import os
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hubscape.operators.groups import lookup_join
from hubscape.plans import delivered
from hubscape.plans.ingest import load_orders
from hubscape.sources.deliveries import FEEDS, read_feed_lines, read_lines
from hubscape.sources.outputs import Output
from tests.support import records, write_tables

FIELD = r'(?:"(?:[^"]|"")*"|(?!")[^,]*)'


def read_reference_records(data_dir: str, table: str, feed: str):
    """Yield a (file, record dict) pair for each well-formed CSV record, in delivery order."""
    for file in (
        pq.read_table(f"{data_dir}/{table}.parquet").sort_by("file_id").to_pylist()
    ):
        try:
            text = (
                file["file_bytes"]
                .decode(FEEDS[feed].encodings[0])
                .removeprefix("\N{BOM}")
            )
        except UnicodeDecodeError:
            continue
        lines = [line for line in re.split(r"\r?\n", text) if line]
        header = FEEDS[feed].positions or [
            name.strip() for name in next(csv.reader([lines.pop(0) if lines else ""]))
        ]
        for line in lines if set(FEEDS[feed].required) <= set(header) else ():
            if re.fullmatch(f"{FIELD}(?:,{FIELD}){{{len(header) - 1}}}", line):
                yield file, dict(zip(header, next(csv.reader([line]))))


def number(text: str) -> float | None:
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def parse_strict_datetime(text: str, fmt: str) -> datetime | None:
    try:
        return (
            parsed
            if (parsed := datetime.strptime(text, fmt)).strftime(fmt) == text
            else None
        )
    except ValueError:
        return None


def write_table_directories(data_dir: str, target_dir: Path, **tables: str) -> str:
    for feed, table in tables.items():
        (target_dir / feed).mkdir(parents=True)
        for file in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
            path = (
                target_dir
                / feed
                / f"{file.get('file_year')} part {999 - file['file_id']}.csv"
            )
            path.write_bytes(file["file_bytes"])
            os.utime(path, (1_700_000_000 + file["file_id"],) * 2)
    return str(target_dir)


@pytest.mark.parametrize("from_folders", [False, True])
def test_mart_sums_orders_and_joins_latest_delivered_weather(
    spark, tiny_dir, tmp_path, from_folders
):
    weather, demand = {}, Counter()
    for _, row in read_reference_records(tiny_dir, "weather_files", "weather"):
        if observed_at := parse_strict_datetime(row["일시"], "%Y-%m-%d %H:%M"):
            measures = (
                number(row["기온(°C)"]),
                number(row["강수량(mm)"]) or 0.0,
                number(row["적설(cm)"]) or 0.0,
            )
            weather[row.get("지점명"), observed_at.date(), observed_at.hour] = measures
    for _, row in read_reference_records(tiny_dir, "order_files", "orders"):
        day = parse_strict_datetime(row["order_date"], "%Y-%m-%d")
        hour = row["order_hour"]
        count = row["order_count"] or "0"
        if (
            day
            and hour.isdigit()
            and int(hour) < 24
            and row["province"]
            and row["district"]
            and count.isdigit()
        ):
            demand[row["district"], row["province"], day.date(), int(hour)] += int(
                count
            )
    expected = {
        (*key, *weather[key[1:]], total)
        for key, total in demand.items()
        if key[1:] in weather
    }

    csv_dir = write_table_directories(
        tiny_dir, tmp_path / "in", orders="order_files", weather="weather_files"
    )
    mart_df = delivered.delivered_demand_mart(
        spark, csv_dir if from_folders else tiny_dir, str(tmp_path)
    )
    columns = (
        "district",
        "province",
        "order_date",
        "order_hour",
        "temp_c",
        "rain_mm",
        "snow_cm",
        "demand",
    )
    assert Counter(map(tuple, mart_df.select(*columns).collect())) == Counter(expected)
    reasons = {
        row["reason"]
        for row in records(
            Output(spark, str(tmp_path))["weather_quarantine"].read_table()
        )
    }
    assert reasons == {"undecodable", "missing_columns", "malformed_record", "bad_time"}


def make_order_csv_line(count: int | str) -> bytes:
    # Synthetic order record.
    return f"2021-03-01,12,치킨,솔도,솔구,{count}\n".encode()


def test_order_lines_are_read_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        order_files=[(i, "a.csv", make_order_csv_line(i) * 5) for i in range(4)],
    )
    lines_df = read_feed_lines(spark, data_dir, "orders", "order_files")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert (
        load_orders(
            lines_df.mapInArrow(count_rows, lines_df.schema),
            Output(spark, str(tmp_path)),
        ).count()
        == 20
    )
    assert rows_read.value == lines_df.count()


def test_load_orders_avoids_shuffle_join_with_many_valid_files(
    spark, tmp_path, monkeypatch
):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")

    def spy_lookup_join(*args):
        joined_df = lookup_join(*args)
        plans.append(joined_df._jdf.queryExecution().executedPlan().toString())
        return joined_df

    monkeypatch.setattr("hubscape.sources.deliveries.lookup_join", spy_lookup_join)
    # The first file is deliberately corrupt.
    files = [
        (file_id, f"{file_id}.csv", make_order_csv_line(1) if file_id else b"\xff")
        for file_id in range(10_000)
    ]
    lines_df = read_feed_lines(
        session,
        write_tables(tmp_path / "in", order_files=files),
        "orders",
        "order_files",
    )
    assert load_orders(lines_df, Output(session, str(tmp_path))).count() == 9999
    assert plans and not any("SortMergeJoin" in plan for plan in plans)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_load_orders_quarantines_undecodable_files_and_invalid_records(
    spark, tmp_path, broadcast_limit
):
    # Synthetic files with deliberate defects.
    files = [
        (
            1,
            "mixed.csv",
            codecs.BOM_UTF8
            + make_order_csv_line("1\r")
            + b"\nshort\n"
            + make_order_csv_line("x")
            + make_order_csv_line(""),
        ),
        (2, "bad_end.csv", make_order_csv_line(2) * 6000 + b"short\n\xff"),
        (3, "empty.csv", b""),
        (4, "no_bytes.csv", None),
        (5, None, make_order_csv_line(5)),
        *[(6, "twice.csv", make_order_csv_line(6))] * 2,
        (7, "one_id.csv", make_order_csv_line(7) + b"short"),
        (7, "one_id_empty.csv", b""),
        (7, "one_id_bad.csv", b"\xff"),
        (None, "no_id.csv", make_order_csv_line(8)),
        (None, "no_id_bad.csv", b"\xff\n\xff"),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    data_dir = write_tables(tmp_path / "in", order_files=files)
    output = Output(session, str(tmp_path))
    orders_df = load_orders(
        read_feed_lines(session, data_dir, "orders", "order_files"), output
    )
    loaded = Counter(
        map(tuple, orders_df.select("file_id", "record_index", "order_count").collect())
    )
    assert loaded == {
        (1, 0, 1): 1,
        (1, 4, None): 1,
        (5, 0, 5): 1,
        (6, 0, 6): 2,
        (7, 0, 7): 2,
    }

    quarantined = (
        output["orders_quarantine"]
        .read_table()
        .orderBy("file_name", "record_index")
        .collect()
    )
    assert [
        (row.file_id, row.file_name, row.reason, row.record_index, row.record)
        for row in quarantined
    ] == [
        (2, "bad_end.csv", "undecodable", None, None),
        (1, "mixed.csv", "malformed_record", 2, "short"),
        (1, "mixed.csv", "bad_count", 3, make_order_csv_line("x").decode().strip()),
        (4, "no_bytes.csv", "undecodable", None, None),
        (None, "no_id_bad.csv", "undecodable", None, None),
        (7, "one_id.csv", "malformed_record", 1, "short"),
        (7, "one_id_bad.csv", "undecodable", None, None),
        (7, "one_id_empty.csv", "malformed_record", 1, "short"),
    ]
    for row in quarantined:
        assert (row.missing, row.columns_found) == (
            ([], [*FEEDS["orders"].positions]) if row.record else (None, None)
        )


def test_projection_scales_every_measure_in_latest_year(spark, small_dir):
    rows, totals = [], Counter()
    for file, row in read_reference_records(small_dir, "footfall_files", "footfall"):
        for measure in (
            name for name in row if "CNT" in name and row["CTY_NM"].strip()
        ):
            district, footfall = row["CTY_NM"].strip(), number(row[measure])
            totals[district, file["file_year"]] += footfall or 0
            if file["file_year"] == 2025:
                day = row["ETL_YMD"].replace("2025", "2026") or None
                rows.append((file["file_id"], district, day, measure, footfall))

    def scale_by_trend(district: str, footfall: float | None) -> float | None:
        series = [totals[district, year] for year in range(2022, 2026)]
        return (
            None
            if footfall is None or not series[3]
            else footfall * np.polyfit(range(-4, 0), series, 1)[1] / series[3]
        )

    actual_df = delivered.delivered_footfall_projection(spark, small_dir).drop(
        "time_cd"
    )
    expected = [(*row[:-1], scale_by_trend(row[1], row[-1])) for row in rows]
    for actual_row, expected_row in zip(
        *(sorted(side, key=_order) for side in (actual_df.collect(), expected)),
        strict=True,
    ):
        assert actual_row[:-1] == expected_row[:-1] and actual_row[-1] == pytest.approx(
            expected_row[-1], abs=0.00501
        )


def _order(row: tuple) -> tuple:
    return repr(row[:-1]), row[-1] is None, row[-1] or 0


def test_projection_csv_has_one_line_per_record_and_unions_measures_across_years(
    spark, tmp_path, caplog
):
    csv_by_year = {
        2019: "ETL_YMD,CTY_NM,OLD_CNT\n20190301,솔구,999\n",
        2023: "ETL_YMD,CTY_NM,남 10.CNT\n20230301,솔구,10\n",
        2024: "CTY_NM,ETL_YMD,A_CNT\r\n 솔구 ,20240301,20\r\n",
        2025: '\N{BOM}\nETL_YMD, CTY_NM,A_CNT\n20250301,솔구,15\n20250301,솔구,15\n1,"솔구,2\n20250301,별구,7',
    }
    files = [
        (year, "flow.csv", year, text.encode()) for year, text in csv_by_year.items()
    ]
    data_dir = write_tables(tmp_path / "in", footfall_files=files)
    delivered.delivered_footfall_projection(
        spark, data_dir, str(tmp_path), district="솔구"
    )
    (file,) = Path(Output(spark, str(tmp_path))["delivered_projection"].current()).glob(
        "*.csv"
    )
    expected_csv = (
        "ETL_YMD,CTY_NM,TIME_CD,A_CNT,남 10.CNT\n" + "20260301,솔구,,20.0,\n" * 2
    )
    assert (
        file.read_bytes() == codecs.BOM_UTF8 + expected_csv.encode()
        and "'growth_pct': 33.3" in caplog.text
    )


def test_read_lines_preserves_line_order_across_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "".join(f"{line}\n" + "\n" * (line % 3) for line in range(30_000))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    assert (
        session.read.text(str(tmp_path))
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 5
    )
    lines = sorted(
        (row["record_index"], row["line"])
        for row in records(read_lines(session, str(tmp_path), "orders"))
    )
    assert lines[0][0] == 0 and len(dict(lines)) == len(lines)
    assert [int(line) for _, line in lines if line] == list(range(30_000))
