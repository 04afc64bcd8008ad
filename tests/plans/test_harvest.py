from statistics import fmean

import pytest

from hubscape.functions.geo import TravelModel
from hubscape.plans import harvest
from hubscape.sources.outputs import Output
from tests import brute_force
from tests.support import (
    assert_same_rows,
    failing_on_call,
    group_rows,
    records,
    query_sql_records,
    write_tables,
)


def test_saved_categories_are_reused_after_failure_and_replaced_by_new_run(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    expected = query_sql_records(awkward_dir, "store_harvest")
    with failing_on_call(Output, "write_csv", 2):
        harvest.store_harvest(spark, awkward_dir, output_dir)
    assert_same_rows(
        records(harvest.read_harvest(spark, output_dir)),
        [row for row in expected if row["category"] == "죽"],
    )
    saved_files = set(harvest.read_harvest(spark, output_dir).inputFiles())

    harvest.store_harvest(spark, awkward_dir, output_dir)
    assert_same_rows(records(harvest.read_harvest(spark, output_dir)), expected)
    assert saved_files < set(harvest.read_harvest(spark, output_dir).inputFiles())
    assert (
        Output(spark, output_dir)["harvest"]
        .latest_run()["without_id"]
        .read_table()
        .count()
        == 2
    )

    harvest.store_harvest(spark, awkward_dir, output_dir, search_area="옆구")
    assert_same_rows(
        records(harvest.read_harvest(spark, output_dir)),
        [row for row in expected if row["search_area"] == "옆구"],
    )


def test_search_area_without_stores_returns_empty_result(spark, awkward_dir, tmp_path):
    assert harvest.store_harvest(
        spark, awkward_dir, str(tmp_path), search_area="없는구"
    ).isEmpty()
    assert harvest.read_harvest(spark, str(tmp_path)).isEmpty()


def test_hubs_per_search_area_resume_from_persisted_stages(
    spark, data_dir, tmp_path, monkeypatch
):
    points_by_address = {
        row["query_text"]: (row["lat"], row["lon"])
        for row in query_sql_records(data_dir, "address_points")
    }
    listings = [
        {**row, "point": points_by_address.get(" ".join(row["address"].split(" ")[:5]))}
        for row in query_sql_records(data_dir, "store_harvest")
    ]
    expected = []
    for (area,), rows in group_rows(
        [row for row in listings if row["point"]], "search_area"
    ).items():
        hub_by_listing = brute_force.hubs(
            {row["listing_id"]: row["point"] for row in rows}, TravelModel().limit_km
        )
        for hub_id in set(hub_by_listing.values()):
            members = [
                row for row in rows if hub_by_listing[row["listing_id"]] == hub_id
            ]
            coords = [row["point"] for row in members]
            expected.append(
                {
                    "search_area": area,
                    "hub_id": hub_id,
                    "listings": len(members),
                    "categories": len(group_rows(members, "category")),
                    **dict(zip(("lat", "lon"), map(fmean, zip(*coords)))),
                    "diameter_km": float(brute_force.distance_matrix_km(coords).max()),
                }
            )
    with failing_on_call(harvest, "area_hubs", 1):
        harvest.harvest_to_store_hubs(spark, data_dir, str(tmp_path))
    for finished_stage in ("keep_first_category", "with_points"):
        monkeypatch.delattr(harvest, finished_stage)
    assert_same_rows(
        records(harvest.harvest_to_store_hubs(spark, data_dir, str(tmp_path))), expected
    )


def test_approx_distinct_store_counts_are_within_tolerance(spark, data_dir):
    listings = [
        row
        for row in query_sql_records(data_dir, "trimmed_listings")
        if row["crawl_rank"]
    ]
    listings_by_category = {
        **group_rows(listings, "category"),
        ("all categories",): listings,
    }
    estimates = records(harvest.distinct_stores_approx(spark, data_dir))
    assert len(estimates) == len(listings_by_category)
    for row in estimates:
        members = listings_by_category[(row["category"],)]
        assert row["listings"] == len(members)
        assert row["names_estimate"] == pytest.approx(
            len({listing["store_name"] for listing in members} - {None}), rel=0.05
        )
        assert row["ids_estimate"] == pytest.approx(
            len({listing["store_id"] for listing in members} - {None, 0}), rel=0.05
        )


def test_estimates_above_sketch_size_ignore_duplicates_and_row_order(spark, tmp_path):
    unique_listings = [
        ("구", ("죽", "국수")[i % 2], i + 1, f"가게{i // 2}") for i in range(200_000)
    ]
    results = []
    for name, listings in {
        "once": unique_listings,
        "repeated": unique_listings[::-1] + unique_listings[::3],
    }.items():
        listing_rows = [
            (listing_id, *listing) for listing_id, listing in enumerate(listings)
        ]
        data_dir = write_tables(
            tmp_path / name,
            crawl_listings=listing_rows,
            crawl_categories=[("죽", 1), ("국수", 2)],
        )
        results.append(
            records(harvest.distinct_stores_approx(spark, data_dir).drop("listings"))
        )
    assert_same_rows(*results)
    for row in results[0]:
        expected_id_count = 200_000 if row["category"] == "all categories" else 100_000
        assert (row["names_estimate"], row["ids_estimate"]) == pytest.approx(
            (100_000, expected_id_count), rel=0.03
        )
