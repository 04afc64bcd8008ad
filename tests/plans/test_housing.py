import csv
import io
from pathlib import Path

import pytest

from hubscape.plans import housing
from hubscape.sources.outputs import Output
from tests import awkward_tables
from tests.support import assert_same_rows, records, query_sql_records


def test_extract_writes_cp949_and_quarantines_unencodable_rows(
    spark, awkward_dir, tmp_path
):
    extract = records(housing.apartment_area_extract(spark, awkward_dir, str(tmp_path)))
    complexes = awkward_tables.place_tables()["apartment_complexes"]
    assert {row["complex_id"] for row in extract} == {
        row[0] for row in complexes if "누리솔구" in (row[1] or "")
    }
    for row in extract:
        assert row["fits_cp949"] == (
            row["complex_name"] != "🍜" and "\u00a0" not in row["address"]
        )
        assert row["households"] == row["households"]

    output, written_rows = Output(spark, str(tmp_path)), []
    for file in Path(output["area_extract"].current()).glob("*.csv"):
        written_rows += csv.DictReader(
            io.StringIO(file.read_bytes().decode("cp949"), newline="")
        )
    assert sorted(
        (int(row["complex_id"]), row["address"], row["complex_name"] or None)
        for row in written_rows
    ) == sorted(
        (row["complex_id"], row["address"], row["complex_name"])
        for row in extract
        if row["fits_cp949"]
    )
    assert (
        output["area_extract_set_aside"].read_table().count()
        == len(extract) - len(written_rows)
        > 0
    )


def test_read_area_returns_only_requested_area(spark, awkward_dir, tmp_path):
    all_rows = records(housing.apartment_area_split(spark, awkward_dir, str(tmp_path)))
    expected = [row for row in all_rows if row["search_area"] == "옆구"]
    assert expected
    assert_same_rows(records(housing.read_area(spark, str(tmp_path), "옆구")), expected)


def test_histogram_rejects_zero_bins(spark, awkward_dir):
    with pytest.raises(ValueError, match="at least 1"):
        housing.household_histogram(spark, awkward_dir, bins=0)


def test_geocode_reuses_complete_cache_and_ignores_partial_write(
    spark, awkward_dir, tmp_path
):
    partial_cache_dir = tmp_path / "located_complexes" / "v00000001"
    partial_cache_dir.mkdir(parents=True)
    # Simulate a truncated Parquet file.
    (partial_cache_dir / "part-0.parquet").write_bytes(b"PAR1")
    expected = query_sql_records(awkward_dir, "apartment_geocode")
    assert_same_rows(
        records(housing.apartment_geocode(spark, awkward_dir, str(tmp_path))), expected
    )
    assert_same_rows(
        records(
            housing.apartment_geocode(spark, str(tmp_path / "no inputs"), str(tmp_path))
        ),
        expected,
    )
