import io
import time
import urllib.request
from datetime import datetime

import pytest

from hubscape.plans import geocode_calls, geocoding
from hubscape.sources.geocoder import call_geocoder
from hubscape.sources.outputs import Output
from hubscape.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    failing_on_call,
    records,
    query_sql_records,
    write_tables,
)

VALID_RESPONSE = '{"addresses":[{"x":"160.5","y":"-30.25"}]}'

# Synthetic responses, many deliberately malformed: (body, expected status, expected candidate count).
RESPONSE_CASES = [
    (VALID_RESPONSE, "ok", 1),
    (f" \r\n{VALID_RESPONSE}\n", "ok", 1),
    ('{"addresses":[{"x":160.5,"y":-3025e-2},7,null,"x"]}', "ok", 4),
    ('{"a":1,"a":2,' + VALID_RESPONSE[1:], "ok", 1),
    (VALID_RESPONSE[:-2] + ',{"q":1,"q":2}]}', "ok", 2),
    (VALID_RESPONSE.replace('"x"', '"x":"1","x"'), "ok", 1),
    ('{"a":1,"a":2,"addresses":"[1]"}', "no_match", 0),
    ('{"a":1,"a":2,"addresses":[5,{"x":1,"y":2}]}', "bad_point", 2),
    (VALID_RESPONSE + ',{"end":"yes"}]<html>', "unreadable", None),
    *(
        (body, "unreadable", None)
        for body in (
            None,
            "",
            "null",
            "7",
            "<html>",
            f"[{VALID_RESPONSE}]",
            VALID_RESPONSE.replace('"', "'"),
        )
    ),
    *(
        (VALID_RESPONSE + suffix, "unreadable", None)
        for suffix in (
            " x",
            "}",
            "]",
            VALID_RESPONSE,
            f",{VALID_RESPONSE}",
            f",{VALID_RESPONSE}]}}",
        )
    ),
    *(
        (VALID_RESPONSE[:end], "unreadable", None)
        for end in range(1, len(VALID_RESPONSE))
    ),
    *(
        (f'{{"addresses":{value}}}', "no_match", 0)
        for value in ("[]", "null", '"[1]"', '{"x":1,"y":2}', "3")
    ),
    ('{"Addresses":[{"x":1,"y":2}]}', "no_match", 0),
    *(
        (f'{{"addresses":[{first},{{"x":1,"y":2}}]}}', "bad_point", 2)
        for first in ("null", "5", '[{"x":1,"y":2}]', '{"x":1}')
    ),
    *(
        (VALID_RESPONSE.replace('"160.5"', x), "bad_point", 1)
        for x in ('""', '"NaN"', '"1d"', '" 1"', '"180.01"', "true", "1e999", "[1]")
    ),
]


def test_parse_replies_validates_responses_strictly(spark):
    responses_df = spark.createDataFrame(
        list(enumerate(body for body, _, _ in RESPONSE_CASES)),
        "id int, reply_body string",
    )
    expected = [
        {
            "id": case_id,
            "status": status,
            "candidates": count,
            **dict(
                zip(("lat", "lon"), (-30.25, 160.5) if status == "ok" else (None, None))
            ),
        }
        for case_id, (_, status, count) in enumerate(RESPONSE_CASES)
    ]
    assert_same_rows(records(geocoding.parse_replies(responses_df)), expected)


def test_cache_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    before = records(geocoding.geocode_cache_upsert(spark, awkward_dir, str(tmp_path)))
    assert {row["action"] for row in before} == {
        "inserted",
        "moved",
        "confirmed",
        "kept",
    }
    cache = geocoding.address_cache(Output(spark, str(tmp_path)))
    geocoding.merge_replies(
        cache, read_table(spark, awkward_dir, "geocode_replies"), "everything-again"
    )
    assert_same_rows(records(cache.read().drop("fetched_at")), before)


def test_cache_upsert_merges_late_arriving_responses(spark, tmp_path):
    responses = [
        (1, "known", datetime(2025, 10, 1), VALID_RESPONSE),
        (2, "recent", datetime(2025, 11, 2), VALID_RESPONSE),
    ]
    updated_body = VALID_RESPONSE.replace("160", "161")
    late_responses = [
        (i, text, datetime(2025, 10, 30), updated_body)
        for i, text in enumerate(["known", "recent", "new"], 3)
    ]
    for response_log in (responses, responses + late_responses):
        data_dir = write_tables(tmp_path / "in", geocode_replies=response_log)
        cache = records(
            geocoding.geocode_cache_upsert(spark, data_dir, str(tmp_path / "out"))
        )
    assert {row["query_text"]: row["lon"] for row in cache} == {
        "known": 161.5,
        "recent": 160.5,
        "new": 161.5,
    }


def test_geocodes_every_cleaned_address_and_returns_null_coordinates_on_failure(
    spark, awkward_dir
):
    def fake_geocoder(address, timeout):
        if "큰동" in address:
            raise TimeoutError
        return f'{{"addresses":[{{"x":{len(address)},"y":{timeout}}}]}}'

    expected_queries = {
        row["by_space" if row["source"] == "store" else "by_word"]
        for row in query_sql_records(awkward_dir, "address_cleaning")
    }
    actual = records(
        geocode_calls.geocode_service_calls(spark, awkward_dir, geocoder=fake_geocoder)
    )
    assert sorted(row["query_text"] for row in actual) == sorted(
        expected_queries - {None}
    )
    for row in actual:
        assert (row["lat"], row["lon"]) == (
            (None, None) if "큰동" in row["query_text"] else (5, len(row["query_text"]))
        )


def test_call_geocoder_respects_concurrency_limit(spark):
    def fake_geocoder(address, timeout):
        start = time.time()
        time.sleep(0.05)
        return f"{start} {time.time()}"

    responses = records(
        call_geocoder(
            spark.range(300).selectExpr("string(id) as query_text"), fake_geocoder
        )
    )
    intervals = [list(map(float, row["reply_body"].split())) for row in responses]
    assert (
        1
        < max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )
        <= 15
    )


def test_restart_skips_completed_batches(spark, tmp_path):
    addresses_df = spark.range(60).selectExpr("string(id) as query_text")
    output = Output(spark, str(tmp_path))
    with failing_on_call(geocode_calls, "call_geocoder", 3):
        geocode_calls.resolve_addresses(
            addresses_df, lambda *_: VALID_RESPONSE, output, wave_addresses=20
        )
    responses_df = geocode_calls.resolve_addresses(
        addresses_df, lambda *_: "{}", output, wave_addresses=20
    )
    actual = records(geocoding.parse_replies(responses_df))
    last_batch_size = output["addresses"].read_table().filter("wave = 2").count()
    assert sorted(row["status"] for row in actual) == ["no_match"] * last_batch_size + [
        "ok"
    ] * (60 - last_batch_size)


def test_configured_geocoder_sends_address_headers_and_timeout(spark, monkeypatch):
    session = spark.newSession()
    captured_requests = []
    with pytest.raises(ValueError, match=geocode_calls.URL_SETTING):
        geocode_calls.build_geocoder(session)
    session.conf.set(geocode_calls.URL_SETTING, "https://geocoder.example/find")
    # Dummy API key.
    session.conf.set(geocode_calls.HEADER_SETTINGS + "Key", "not-a-real-key")

    def fake_urlopen(request, timeout):
        captured_requests.append((request.full_url, request.get_header("Key"), timeout))
        return io.BytesIO(VALID_RESPONSE.encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    geocoder = geocode_calls.build_geocoder(session)
    assert geocoder("길 1&2", 5) == VALID_RESPONSE and "not-a-real-key" not in repr(
        geocoder
    )
    assert captured_requests == [
        ("https://geocoder.example/find?query=%EA%B8%B8+1%262", "not-a-real-key", 5)
    ]
