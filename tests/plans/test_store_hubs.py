import json
from collections import Counter
from pathlib import Path
from statistics import fmean

import pytest

from hubscape.functions.geo import TravelModel
from hubscape.plans import coverage, store_hubs, stores
from hubscape.sources.outputs import Output
from hubscape.sources.tables import MissingColumnsError
from tests import brute_force
from tests.support import (
    assert_same_rows,
    group_rows,
    records,
    query_sql_records,
    write_tables,
)

LIMIT_KM = TravelModel().limit_km


def coordinates_by_id(rows) -> dict:
    return {row["entry_id"]: (row["lat"], row["lon"]) for row in rows}


def diameter(rows) -> float:
    return float(brute_force.distance_matrix_km(coordinates_by_id(rows).values()).max())


def summarize_stores(rows) -> dict:
    centroid = {axis: fmean(row[axis] for row in rows) for axis in ("lat", "lon")}
    return {
        "stores": len(rows),
        **centroid,
        "hull": brute_force.outline(
            [point for _, point in sorted(coordinates_by_id(rows).items())]
        ),
    }


def group_stores_by_hub(rows, limit_km: float = LIMIT_KM) -> dict:
    hub_ids = brute_force.hubs(coordinates_by_id(rows), limit_km)
    return {
        hub_id: [row for row in rows if hub_ids[row["entry_id"]] == hub_id]
        for hub_id in set(hub_ids.values())
    }


def read_json_lines(output: Output) -> list[str]:
    return [
        line
        for file in Path(output.current()).glob("*.json")
        for line in file.read_text("utf-8").splitlines()
    ]


@pytest.fixture(scope="module")
def located(data_dir):
    return query_sql_records(data_dir, "store_map_export")


def test_default_distance_limit_is_about_834_metres():
    assert LIMIT_KM == pytest.approx(0.834168, abs=1e-6)
    with pytest.raises(ValueError, match="positive"):
        TravelModel(speed_kmh=0)


def test_hubs_are_placed_and_exported(spark, data_dir, located, tmp_path, caplog):
    hubs = group_stores_by_hub(located)
    expected = [
        {"hub_id": hub_id, **summarize_stores(members)}
        for hub_id, members in hubs.items()
    ]
    assert_same_rows(
        records(store_hubs.store_hub_placement(spark, data_dir, str(tmp_path))),
        expected,
    )
    output = Output(spark, str(tmp_path))
    assert_same_rows(
        list(map(json.loads, read_json_lines(output["store_hubs"]))), expected
    )
    assigned = [
        {
            **{key: row[key] for key in ("entry_id", "store_name", "lat", "lon")},
            "hub_id": hub_id,
            "hub_stores": len(members),
        }
        for hub_id, members in hubs.items()
        for row in members
    ]
    assert_same_rows(
        list(map(json.loads, read_json_lines(output["hub_stores"]))), assigned
    )
    assert (
        f"{len(hubs)} hubs at a limit of 0.834 km" in caplog.text
        and "map centre" in caplog.text
    )


def test_hub_counts_match_reference_for_each_time_limit(spark, data_dir, located):
    expected = []
    for minutes in (5, 10, 15):
        limit_km = TravelModel(minutes).limit_km
        hubs = group_stores_by_hub(located, limit_km).values()
        sizes = list(map(len, hubs))
        counts = {
            "hubs": len(sizes),
            "single_store_hubs": sizes.count(1),
            "largest_hub": max(sizes),
        }
        expected.append(
            {
                "minutes": minutes,
                "limit_km": limit_km,
                **counts,
                "max_diameter_km": max(map(diameter, hubs)),
            }
        )
    assert_same_rows(
        records(store_hubs.hub_count_by_time_limit(spark, data_dir)), expected
    )


def test_merge_tree_matches_reference_per_district(spark, data_dir, located):
    expected = [
        {
            "district": district,
            "low_id": low_id,
            "high_id": high_id,
            "height_km": height,
            "stores": len(left + right),
        }
        for (district,), rows in group_rows(located, "district").items()
        for low_id, high_id, height, left, right in brute_force.merges(
            coordinates_by_id(rows)
        )
        if height > 0
    ]
    assert_same_rows(records(store_hubs.store_merge_tree(spark, data_dir)), expected)


def test_hub_evaluation_and_approx_cophenetic_correlation_match_reference(
    spark, data_dir, located
):
    expected_exact, expected_approx = [], []
    for (district,), rows in group_rows(located, "district").items():
        cpcc = brute_force.cophenetic_correlation(coordinates_by_id(rows))
        hubs = group_stores_by_hub(rows).values()
        verdict = cpcc and (
            "very_good" if cpcc >= 0.8 else "fair" if cpcc >= 0.6 else "low"
        )
        base_row = {"district": district, "stores": len(rows)}
        metrics = {
            "hubs": len(hubs),
            "max_diameter_km": max(map(diameter, hubs)),
            "violations": 0,
        }
        expected_exact.append({**base_row, **metrics, "cpcc": cpcc, "verdict": verdict})
        expected_approx.append(
            {
                **base_row,
                "total_pairs": len(rows) * (len(rows) - 1) // 2,
                "cpcc_estimate": cpcc,
            }
        )
    assert_same_rows(
        records(store_hubs.store_hub_evaluation(spark, data_dir)), expected_exact
    )
    assert_same_rows(
        records(store_hubs.cophenetic_corr_approx(spark, data_dir)), expected_approx
    )


def test_reach_zones_match_connected_components(spark, data_dir, located):
    zones = brute_force.connected_zones(coordinates_by_id(located), LIMIT_KM)
    sizes = Counter(zones.values())
    expected = [
        {"entry_id": entry_id, "zone_id": zone, "zone_stores": sizes[zone]}
        for entry_id, zone in zones.items()
    ]
    assert_same_rows(records(stores.store_reach_zones(spark, data_dir)), expected)


def test_neighbourhood_convex_hulls_match_reference(spark, data_dir, located):
    expected = [
        {"district": key[0], "dong": key[1], **summarize_stores(rows)}
        for key, rows in group_rows(located, "district", "dong").items()
    ]
    for row in expected:
        row["shape"] = {1: "point", 2: "line"}.get(len(row["hull"]), "polygon")
    assert_same_rows(records(stores.dong_store_hulls(spark, data_dir)), expected)


def test_each_complex_is_assigned_to_nearest_hub(spark, data_dir, located):
    hubs = {
        hub_id: summarize_stores(members)
        for hub_id, members in group_stores_by_hub(located).items()
    }
    expected = []
    for row in query_sql_records(data_dir, "apartment_geocode"):
        km, nearest_id = min(
            (
                brute_force.haversine_km(
                    (row["lat"], row["lon"]), (hub["lat"], hub["lon"])
                ),
                hub_id,
            )
            for hub_id, hub in hubs.items()
        )
        trip = {
            "hub_id": nearest_id,
            "distance_km": km,
            "minutes": 10 * km / LIMIT_KM,
            "in_reach": km <= LIMIT_KM,
        }
        expected.append(
            {"complex_id": row["complex_id"], "households": row["households"], **trip}
        )
    assert_same_rows(records(coverage.apartment_nearest_hub(spark, data_dir)), expected)


def test_map_export_preserves_korean_text_and_row_counts_reconcile(
    spark, awkward_dir, tmp_path
):
    num_located = stores.store_map_export(spark, awkward_dir, str(tmp_path)).count()
    output = Output(spark, str(tmp_path))
    markers = read_json_lines(output["store_markers"])
    assert len(markers) == num_located and any(
        '"store_name":"가게"' in line for line in markers
    )
    assert (
        num_located + output["unlocated_stores"].read_table().count()
        == stores.store_points(spark, awkward_dir).count()
    )


def test_map_is_not_written_when_no_stores_are_geocoded(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path / "in", store_directory=[(1, "죽", "가게", "모르는 주소")]
    )
    assert stores.store_map_export(spark, data_dir, str(tmp_path / "out")).isEmpty()
    assert (
        not (tmp_path / "out" / "store_markers").exists()
        and "nothing could be located" in caplog.text
    )


@pytest.mark.parametrize(
    "job",
    [
        stores.store_map_export,
        store_hubs.store_hub_placement,
        store_hubs.store_hub_evaluation,
    ],
)
def test_job_fails_fast_on_missing_column(spark, tmp_path, job):
    missing_address_df = spark.range(1).selectExpr(
        "id as entry_id", "'가게' as store_name"
    )
    missing_address_df.write.parquet(str(tmp_path / "store_directory.parquet"))
    with pytest.raises(
        MissingColumnsError, match=r"\['address'\]; found \['entry_id', 'store_name'\]"
    ):
        job(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
