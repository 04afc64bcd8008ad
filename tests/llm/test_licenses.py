import pytest

from hubscape.llm.license_texts import TEMPLATES, Template
from hubscape.llm.licenses import scan_licenses
from tests.llm.support import (
    clashing_columns_preserved,
    random_text,
    make_df,
    with_clashing_columns,
)
from tests.support import records


def run_license_scan(spark, texts: list[str], **options) -> list[dict]:
    return sorted(
        records(scan_licenses(make_df(spark, list(enumerate(texts))), **options)),
        key=lambda r: r["doc_id"],
    )


def test_distinguishes_similar_templates_embedded_in_text(spark):
    variants = [
        template.text.upper().replace(" ", "\n * ", 2) for template in TEMPLATES
    ]
    actual = run_license_scan(
        spark,
        [
            f"É😀 {random_text(1, 90)} {variant} {random_text(2, 90)}"
            for variant in variants
        ],
    )
    for template, variant, row in zip(TEMPLATES, variants, actual):
        (notice,) = row["notices"]
        assert (notice["license"], notice["similarity"], notice["differences"]) == (
            template.license,
            1,
            [],
        )
        assert (
            row["text"][notice["start"] : notice["end"]] == variant.rstrip(".")
            and notice["saved_bytes"] > 0
        )


def test_reports_wording_differences_and_ignores_unknown_licenses(spark):
    # These notices are altered for the test.
    modified_row, *unmatched_rows = run_license_scan(
        spark,
        [
            "This library is licensed under the GNU General Public License, version 3.",
            "Licensed under the Apache License, Version 1.1.",
            "Released under the Zlib License.",
            "Not all rights are reserved, and this work is under the weather.",
        ],
    )
    assert modified_row["licenses"] == ["GPL-3.0"] and modified_row["notices"][0][
        "similarity"
    ] == pytest.approx(11 / 12)
    assert modified_row["notices"][0]["differences"] == [
        {"expected": "work", "found": "library"}
    ]
    assert [row["licenses"] for row in unmatched_rows] == [[], [], []]


def test_detects_all_consecutive_notices(spark):
    (row,) = run_license_scan(
        spark, ["\n".join(template.text for template in TEMPLATES * 2)]
    )
    assert [notice["license"] for notice in row["notices"]] == [
        template.license for template in TEMPLATES * 2
    ]


def test_custom_templates_replace_defaults(spark):
    custom_templates = [Template("House", "For use within the house only.")]
    actual = run_license_scan(
        spark,
        ["for use within the house only", "All rights reserved."],
        templates=custom_templates,
    )
    assert [row["licenses"] for row in actual] == [["House"], []]


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    rows = [
        (1, None),
        (2, ""),
        (None, f"{random_text(0, 200_000)} {notice}"),
        (4, notice),
        (4, notice),
    ]
    actual = records(
        scan_licenses(with_clashing_columns(make_df(spark, rows), "licenses"))
    )
    expected = [(0, ["MIT"]), (1, []), (2, []), (4, ["MIT"]), (4, ["MIT"])]
    assert sorted(
        (row["doc_id"] or 0, row["licenses"]) for row in actual
    ) == expected and clashing_columns_preserved(actual)
    assert records(scan_licenses(make_df(spark, []))) == []
