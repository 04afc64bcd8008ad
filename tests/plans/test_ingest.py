"""Test the CSV loaders against a reference built on Python's codecs and csv module."""

import csv
import io
import random
import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from hubscape.plans import ingest
from hubscape.sources.deliveries import FEEDS, FeedSpec, read_deliveries
from hubscape.sources.outputs import Output
from tests.support import assert_same_rows, records, write_tables

# Synthetic, deliberately malformed input files, as (feed, folder, name, bytes).
FILES = [
    (
        "orders",
        "primary",
        "a",
        "\ufeff2021-03-02,007,,가도, 구 ,\r\n\n2021-03-02,1,죽,가도,구,9\n2021-03-02,1,죽,가도,구,9".encode(),
    ),
    (
        "orders",
        "other",
        "b",
        b"2021-02-30,1,a,b,c,1\n2021-03-02,24,a,b,c,1\n2021-03-02,1,a,,c,1\n2021-03-02,1,a,b,c,-1\nx\n",
    ),
    ("orders", "primary", "c", b""),
    ("orders", "primary", "d", "가".encode("cp949")),
    (
        "weather",
        "primary",
        "e",
        "적설(cm),일시 ,강수량(mm),기온(°C)\n,2021-01-01 23:30,1e3,-0.5\n1,2021-01-01 24:00,,\n".encode(
            "cp949"
        ),
    ),
    ("weather", "primary", "f", "일시,적설(cm)\n".encode("cp949")),
    ("visibility", "primary", "hidden", b""),
    (
        "visibility",
        "fallback",
        "hidden",
        "일시,시정(10m)\n2021-01-01 01:00,5\n".encode(),
    ),
    (
        "visibility",
        "fallback",
        "only",
        "지점명,일시,시정(10m)\n가도,2021-01-01 02:00,.5\n".encode("cp949"),
    ),
    ("visibility", "other", "ignored", "일시,시정(10m)\n2021-01-01 03:00,5\n".encode()),
    (
        "stores",
        "primary",
        "g",
        '"주소",가게명\r\n"한 줄\r\n\r\n두, 줄","똠 ""방"" \\"\r\n"",5" 피자\r\n""\r\n \r\na,b,c\r\n'.encode(
            "cp949"
        ),
    ),
    (
        "stores",
        "primary",
        "h",
        ('가게명,주소\n🍜,"' + '긴 ""주소"", ' * 9000 + '"').encode(),
    ),
    (
        "apartments",
        "primary",
        "i",
        "\ufeff주소,세대수,동수\n집,미상,1234567890\n,12.5,3\n".encode(),
    ),
    (
        "footfall",
        "primary",
        "j",
        " CTY_NM,ETL_YMD,rev_cnt,A_CNT ,CNT_B\n\u3000구 ,,1,2.5,없음\n ,20250301,1,2,3\n".encode(),
    ),
    ("unheard-of", "primary", "k", b"a,b\n1,2\n3\n"),
]


@pytest.fixture(scope="module")
def made_up_dir(tmp_path_factory):
    rows = [
        (file_id, feed, folder, name, None, content)
        for file_id, (feed, folder, name, content) in enumerate(FILES)
    ]
    return write_tables(tmp_path_factory.mktemp("deliveries"), csv_files=rows)


@pytest.fixture(scope="module", params=["small_dir", "made_up_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def decode_file(file: dict) -> dict:
    spec = FEEDS.get(file["feed"], FeedSpec())
    for encoding in spec.encodings:
        try:
            text = file["file_bytes"].decode(encoding).removeprefix("\ufeff")
        except UnicodeDecodeError:
            continue
        rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
        header = spec.positions or [
            name.strip() for name in (rows.pop(0) if rows else [])
        ]
        missing = [name for name in spec.required if name not in header]
        valid = [dict(zip(header, row)) for row in rows if len(row) == len(header)]
        result = {
            "good": valid,
            "good_records": len(valid),
            "bad_records": len(rows) - len(valid),
            "status": "ok",
        }
        return {
            **file,
            "encoding": encoding,
            "missing": missing,
            **({"status": "missing_columns"} if missing else result),
        }
    return {**file, "status": "undecodable"}


@pytest.fixture(scope="module")
def files(folder):
    return [
        decode_file(file)
        for file in pq.read_table(f"{folder}/csv_files.parquet").to_pylist()
    ]


def good_records(files, feed: str):
    return [
        (file, record)
        for file in files
        if file["feed"] == feed
        for record in file.get("good", [])
    ]


def number(text):
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def parse_int(text, max_digits: int = 9):
    return int(text) if re.fullmatch(f"[0-9]{{1,{max_digits}}}", text or "") else None


def parse_timestamp(text: str, fmt: str = "%Y-%m-%d %H:%M"):
    try:
        parsed = datetime.strptime(text, fmt)
    except ValueError:
        return None
    return parsed if parsed.strftime(fmt) == text else None


def assert_loaded(df, expected: list[tuple]) -> None:
    assert expected
    assert_same_rows(
        records(df), [dict(zip(df.columns, values, strict=True)) for values in expected]
    )


def test_audit(spark, folder, files):
    audit_df = ingest.csv_file_audit(spark, folder)
    assert_loaded(audit_df, [tuple(map(file.get, audit_df.columns)) for file in files])


def test_orders(spark, folder, files):
    expected = []
    for file, record in good_records(files, "orders"):
        day, hour, category, province, district, count = record.values()
        day = parse_timestamp(day, "%Y-%m-%d")
        is_valid_count = not count or parse_int(count, 18) is not None
        if (
            day
            and parse_int(hour, 99) in range(24)
            and province
            and district
            and is_valid_count
        ):
            expected.append(
                (
                    file["file_id"],
                    day.date(),
                    int(hour),
                    category or None,
                    province,
                    district,
                    parse_int(count, 18),
                )
            )
    assert_loaded(ingest.order_csv_ingest(spark, folder), expected)


def test_weather(spark, folder, files):
    expected = [
        (file["file_id"], row.get("지점명") or None, ts.date(), ts.hour)
        + (
            number(row["기온(°C)"]),
            number(row["강수량(mm)"]) or 0.0,
            number(row["적설(cm)"]) or 0.0,
        )
        for file, row in good_records(files, "weather")
        if (ts := parse_timestamp(row["일시"]))
    ]
    assert_loaded(ingest.weather_csv_ingest(spark, folder), expected)


def test_visibility(spark, folder, files):
    primary_names = {
        file["file_name"]
        for file in files
        if (file["feed"], file["folder"]) == ("visibility", "primary")
    }
    expected = [
        (
            file["file_id"],
            file["folder"],
            row.get("지점명") or None,
            ts.date(),
            ts.hour,
            number(row["시정(10m)"]),
        )
        for file, row in good_records(files, "visibility")
        if file["folder"]
        == ("primary" if file["file_name"] in primary_names else "fallback")
        and (ts := parse_timestamp(row["일시"]))
    ]
    assert_loaded(ingest.visibility_csv_ingest(spark, folder), expected)


def test_stores(spark, folder, files):
    expected = [
        (
            file["file_id"],
            file["encoding"],
            *(row.get(name) or None for name in ("카테고리", "가게명", "주소")),
        )
        for file, row in good_records(files, "stores")
    ]
    assert_loaded(ingest.store_csv_ingest(spark, folder), expected)


def test_apartments(spark, folder, files):
    expected = [
        (
            file["file_id"],
            file["encoding"],
            row["주소"] or None,
            row.get("단지명_공시가격") or None,
        )
        + (parse_int(row.get("동수")), number(row["세대수"]))
        for file, row in good_records(files, "apartments")
    ]
    assert_loaded(ingest.apartment_csv_ingest(spark, folder), expected)


def test_footfall(spark, folder, files):
    expected = [
        (
            file["file_id"],
            file["file_year"],
            district,
            row["ETL_YMD"] or None,
            parse_int(row.get("TIME_CD")),
            name,
            number(value),
        )
        for file, row in good_records(files, "footfall")
        for name, value in row.items()
        if "CNT" in name and (district := row["CTY_NM"].strip())
    ]
    assert_loaded(ingest.footfall_csv_ingest(spark, folder), expected)


def test_quarantine_of_rejected_files_and_records_is_idempotent(
    spark, made_up_dir, tmp_path
):
    for _ in range(2):
        ingest.order_csv_ingest(spark, made_up_dir, str(tmp_path))
    output = Output(spark, str(tmp_path))
    assert output["orders"].read_table().count() == 3
    reasons = Counter(
        row["reason"] for row in records(output["orders_quarantine"].read_table())
    )
    assert reasons == Counter(
        [
            "bad_date",
            "bad_hour",
            "no_place",
            "bad_count",
            "malformed_record",
            "undecodable",
        ]
    )


def test_loads_files_from_disk_and_rejects_malformed_quoting(spark, tmp_path):
    (tmp_path / "in").mkdir()
    # Synthetic input: one file truncated inside a quoted field, and one missing the address column.
    (tmp_path / "in" / "cut.csv").write_bytes(
        '가게명,주소\n가\r게,길 1\n"a"b,길 2\n끝,"길'.encode()
    )
    (tmp_path / "in" / "names.csv").write_bytes("가게명,전화\n가게,1\n".encode("cp949"))
    output = Output(spark, str(tmp_path / "out"))
    stores_df = ingest.load_stores(
        read_deliveries(spark, str(tmp_path / "in"), "stores"), output
    )
    assert [row["store_name"] for row in records(stores_df)] == ["가\r게"]
    rejected = {
        row["record"]: row for row in records(output["stores_quarantine"].read_table())
    }
    assert rejected.keys() == {'"a"b,길 2', '끝,"길', None}
    assert (rejected[None]["missing"], rejected[None]["columns_found"]) == (
        ["주소"],
        ["가게명", "전화"],
    )


def test_random_csv_writer_output_round_trips(spark, tmp_path):
    rng = random.Random(1)
    csv_files = []
    expected = []
    for file_id in range(500):
        field_counts = rng.choices([1, 2, 2, 3], k=rng.randint(0, 6))
        rows = [
            [
                "".join(rng.choices('a가",\n\r \\\0', k=rng.randint(0, 5)))
                for _ in range(n)
            ]
            for n in field_counts
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=file_id % 2 * csv.QUOTE_ALL,
        )
        writer.writerows([["가게명", "주소"], *rows])
        csv_files.append(
            (file_id, "stores", "primary", "random", None, buffer.getvalue().encode())
        )
        expected += [
            (file_id, "utf-8", None, row[0] or None, row[1] or None)
            for row in rows
            if len(row) == 2
        ]
    assert_loaded(
        ingest.store_csv_ingest(spark, write_tables(tmp_path, csv_files=csv_files)),
        expected,
    )


def test_large_file_is_split_across_tasks_and_preserves_record_index(spark, tmp_path):
    content = "".join(
        f"2021-03-02,1,죽,가도,구,{index}\n" for index in range(40_001)
    ).encode()
    folder = write_tables(
        tmp_path / "in", csv_files=[(1, "orders", "primary", "large", None, content)]
    )
    ingest.order_csv_ingest(spark, folder, str(tmp_path / "out"))
    orders_df = Output(spark, str(tmp_path / "out"))["orders"].read_table()
    assert (
        orders_df.count()
        == orders_df.filter("record_index = order_count").distinct().count()
        == 40_001
    )
    assert len(orders_df.inputFiles()) > 2
