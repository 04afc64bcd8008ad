"""Test that jobs read persisted outputs instead of raw tables when reuse is enabled in the session config."""

import pytest

from hubscape.plans import geocoding, mart, profiles, stores
from hubscape.sources.outputs import REUSE_SETTING
from tests import awkward_tables
from tests.support import assert_same_rows, records, query_sql_records, write_tables


@pytest.mark.parametrize(
    ("store", "job", "definition"),
    [
        (mart.demand_mart_build, profiles.mart_describe, "mart_describe"),
        (geocoding.geocode_cache_upsert, stores.store_map_export, "store_map_export"),
    ],
)
def test_reuses_persisted_output_instead_of_raw_tables(
    spark, awkward_dir, tmp_path, store, job, definition
):
    store(spark, awkward_dir, str(tmp_path / "out"))
    stores_only_dir = write_tables(
        tmp_path / "in",
        store_directory=awkward_tables.place_tables()["store_directory"],
    )
    session = spark.newSession()
    assert job(session, stores_only_dir).isEmpty()
    session.conf.set(REUSE_SETTING, str(tmp_path / "out"))
    assert_same_rows(
        records(job(session, stores_only_dir)),
        query_sql_records(awkward_dir, definition),
    )


def test_job_filters_by_district_only_when_requested(spark, awkward_dir, tmp_path):
    mart.district_mart_export(spark, awkward_dir, str(tmp_path))
    session = spark.newSession()
    expected = query_sql_records(awkward_dir, "rain_demand_lift")
    session.conf.set(REUSE_SETTING, str(tmp_path))
    assert_same_rows(records(profiles.rain_demand_lift(session, awkward_dir)), expected)
    filtered = records(
        profiles.rain_demand_lift(session, awkward_dir, district=mart.STUDY_DISTRICT)
    )
    assert_same_rows(
        filtered, [row for row in expected if row["district"] == mart.STUDY_DISTRICT]
    )
