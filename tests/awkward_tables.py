"""Small synthetic input tables covering the dirty data and edge cases the jobs must handle."""

import json
import random
import unicodedata
from datetime import date, datetime, timedelta

NAN, INF = float("nan"), float("inf")
DISTRICT = "누리솔구"
OCTOBER = datetime(2025, 10, 5)
NOVEMBER = datetime(2025, 11, 1)


def make_geocode_reply(lat, lon) -> str:
    return json.dumps({"status": "OK", "addresses": [{"x": str(lon), "y": str(lat)}]})


def demand_tables() -> dict:
    hours = [
        (date(2021, 2, 8) + timedelta(day_offset), hour)
        for day_offset in (*range(7), 52, 53)
        for hour in (0, 3, 4, 11, 13, 17, 20, 21)
    ]
    orders, weather, visibility = [], [], []
    for i, (day, hour) in enumerate(hours):
        received_at = datetime(day.year, day.month, day.day, hour) + timedelta(
            hours=(1, 24, 25, 700)[i % 4]
        )
        orders.append(
            (
                str(day),
                hour,
                "죽",
                "가도",
                DISTRICT,
                400 if i % 29 == 0 else i % 9 + hour,
                received_at,
            )
        )
        if i % 3 == 0:
            orders += [
                (str(day), hour, None, "가도", DISTRICT, 2, datetime(2021, 6, 30))
            ] * 2
        if i % 4 == 0:
            orders.append(
                (str(day), hour, "죽", "가도", f"{DISTRICT} ", 5, received_at)
            )
        if i % 17:
            temp_c = (None, NAN, -3.5, *range(12))[i % 15]
            weather.append(
                (
                    i,
                    "가도",
                    f"{day} {hour:02d}:00",
                    temp_c,
                    (None, 1.5, 0.0, -1.0, INF)[i % 5],
                    None,
                )
            )
        if i % 13:
            visibility.append(
                (i, "가도", f"{day} {hour:02d}:30", (NAN, 100.0, 2000.0, 40.0)[i % 4])
            )
    now = datetime(2021, 2, 9)
    orders += [
        ("2021-02-09", 1, "죽", "나도", DISTRICT, None, now),
        ("2021-02-09", 0, "죽", "나도", "", 0, now),
        ("2021-02-09", 1, "죽", "관측없는도", "외딴구", 3, now),
        *(
            (order_date, 3, "죽", "가도", DISTRICT, 1, now)
            for order_date in (
                None,
                "",
                "2021-02-30",
                "2021-2-9",
                "2021-02-09\n",
                "2021-02-9 ",
            )
        ),
        *(
            ("2021-02-09", hour, "죽", "가도", DISTRICT, 1, now)
            for hour in (None, -1, 24, 2**31 - 1)
        ),
        ("2021-02-09", 3, "죽", None, DISTRICT, 1, now),
        ("2021-02-09", 3, "죽", "가도", None, -1, now),
        ("2021-02-09", 3, "죽", "가도", DISTRICT, -1, now),
    ]
    weather += [
        (500, "가도", "2021-02-09 03:30", None, None, 2.0),
        (-1, "가도", "2021-02-09 04:00", 99.0, 99.0, 99.0),
        (501, "나도", "2021-02-09 01:00", 1.0),
        (502, "나도", "2021-02-09 00:59", 1.0),
        (503, None, "2021-02-09 03:00", 1.0),
        *(
            (600 + i, "가도", observed_at, 50.0)
            for i, observed_at in enumerate(
                (None, "점검중", "2021-02-08 24:00", "2021-02-09 11:60")
            )
        ),
    ]
    return {
        "delivery_orders": orders,
        "weather_obs": weather,
        "visibility_obs": visibility,
    }


def peak_demand_tables() -> dict:
    """Extend the dirty demand tables with two districts that have clear meal-time peaks and two extra weather days."""
    tables, rng = demand_tables(), random.Random(3)
    for i in range(24 * 30):
        timestamp = datetime(2021, 5, 1) + timedelta(hours=i)
        rain_mm = 3.0 * (i // 7 % 6 == 0)
        tables["weather_obs"].append(
            (
                1000 + i,
                "다도",
                f"{timestamp:%Y-%m-%d %H:%M}",
                rng.uniform(5, 25),
                rain_mm,
            )
        )
        tables["visibility_obs"].append(
            (1000 + i, "다도", f"{timestamp:%Y-%m-%d %H:%M}", rng.uniform(50, 2000))
        )
        base_demand = (
            20
            if 17 <= timestamp.hour <= 20
            else 10 if 11 <= timestamp.hour <= 13 else 1
        ) + rain_mm
        for district, scale in (
            (("작은구", 1), ("큰구", 6)) if timestamp.day <= 28 else ()
        ):
            order_count = int(scale * base_demand * rng.uniform(0.7, 1.4))
            tables["delivery_orders"].append(
                (
                    str(timestamp.date()),
                    timestamp.hour,
                    "죽",
                    "다도",
                    district,
                    order_count,
                    timestamp,
                )
            )
    return tables


def footfall_tables() -> dict:
    archive = [
        *(
            (
                year,
                year * 10000 + 301,
                f" {DISTRICT}\u3000",
                3,
                10.5 * (year - 2020),
                NAN,
                None,
                4.0,
            )
            for year in (2022, 2023, 2024)
        ),
        (2024, None, DISTRICT, None, 7.0),
        (2019, 20190301, "옛날구", 3, 5.0),
        (2022, 20220301, "줄어든구", 0, 900.0),
        (2022, 20220301, "빈구", 0, 9.0),
        (2023, 20230301, " ", 3, 5.0),
        (2023, 20230301, None, 3, 5.0),
    ]
    latest = [
        *[("20250301", 3, DISTRICT, 1.25, 50.0, INF)] * 2,
        (None, 6, DISTRICT, None, 3.0),
        ("20252025", 0, "새구", 0.125, 0.375, 2.5),
        ("20250301", 0, "줄어든구", 1.0),
        ("20250301", 0, "빈구", 0.0, 0.0),
    ]
    return {"footfall_archive": archive, "footfall_latest": latest}


def place_tables() -> dict:
    street_points = [
        (30 + i % 4 * 0.00031 + i // 8 * 0.012, 160 + i * 0.00023) for i in range(16)
    ]
    points_by_dong = {
        "큰동": [*street_points, (30.09, 160.09)],
        "줄동": [(30.03, 160.02 + i * i / 4096) for i in range(5)],
        "점동": [(30.04, 160.001)] * 4,
        "셋동": [(30.05, 160.0), (30.0502, 160.0), (30.08, 160.03)],
        "둘동": [(30.06, 160.0), (30.06, 160.05)],
        "홀동": [(-30.0, -20.0)],
    }
    addresses, replies = [], []
    for dong, points in points_by_dong.items():
        for lot, point in enumerate(points):
            address = f"가도 {'먼구' if dong == '홀동' else DISTRICT} {dong} 길 {lot}"
            addresses.append(
                address + ("", " 2층", " " + "안내 " * 3000 + "옆구")[lot % 3]
            )
            replies.append((address, OCTOBER, make_geocode_reply(*point)))
    addresses += [
        None,
        "",
        " ",
        "가도",
        f"가도  {DISTRICT} 큰동 길 1",
        f"\t가도\u00a0{DISTRICT}\n큰동 길\u30002",
        "실패 만 한 주소",
    ]
    addresses.append(unicodedata.normalize("NFD", addresses[0]))
    replies += [
        ("", OCTOBER, make_geocode_reply(30.0001, 160.0001)),
        ("가도", NOVEMBER, '{"addresses":[{"x":160.5,"y":30}]}'),
        (replies[0][0], NOVEMBER, "<html>"),
        (replies[1][0], NOVEMBER, make_geocode_reply(30.0007, 160.0002)),
        (replies[2][0], NOVEMBER, replies[2][2]),
        (replies[3][0], OCTOBER, make_geocode_reply(30.0011, 160.0004)),
        (replies[4][0], datetime(2025, 10, 1), make_geocode_reply(1, 1)),
        *(
            ("실패 만 한 주소", OCTOBER, body)
            for body in (
                None,
                make_geocode_reply(30, 160)[:-1],
                make_geocode_reply(160, 30),
                '{"error":{}}',
            )
        ),
    ]
    names = ["가게", 'a,"b"\\', "🍜", None, " 똠방\r\n각하 "]
    household_counts = [
        12.9,
        700.0,
        701.0,
        1500.0,
        1501.0,
        3.0,
        NAN,
        None,
        40.0,
    ] * 2 + [20.0] * len(addresses)
    complexes = [
        (
            500 - i,
            raw_address,
            names[i % 5],
            i or None,
            0.0 if "점동" in (raw_address or "") else household_counts[i],
        )
        for i, raw_address in enumerate(addresses)
    ]
    listings = [
        (DISTRICT, ("죽", "국수")[i % 2], i + 1, f"가게{i // 3}", raw_address)
        for i, raw_address in enumerate(addresses)
    ]
    listings += [
        (DISTRICT, "죽", 0, "늦은 가게", addresses[0]),
        (DISTRICT, "국수", 7, "\u3000늦은 가게 ", f" {addresses[0]}\n"),
        (DISTRICT, "국수", None, "가게0", None),
        (f"{DISTRICT} 큰동", "국수", 8, "가게0", addresses[1]),
        ("옆구", "국수", 8, "가게0", addresses[2]),
        *((area, "죽", 9, "가게0", addresses[0]) for area in (None, "", "구")),
        *(
            (DISTRICT, category, 9, "가게0", addresses[0])
            for category in (None, "모름")
        ),
        *((DISTRICT, "죽", 9, name, addresses[0]) for name in (None, " ")),
    ]
    return {
        "store_directory": [
            (i * 7 % 101, "죽", names[i % 5], raw_address)
            for i, raw_address in enumerate(addresses)
        ],
        "apartment_complexes": complexes,
        "geocode_replies": [(i, *reply) for i, reply in enumerate(replies)],
        "crawl_categories": [("죽", 1), ("국수", 2), ("만두", 3)],
        "crawl_listings": [
            (i, *listing, OCTOBER) for i, listing in enumerate(listings)
        ],
    }


def all_tables() -> dict:
    return {**demand_tables(), **footfall_tables(), **place_tables()}
