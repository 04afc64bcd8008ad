import random

import pytest

from hubscape.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.support import (
    clashing_columns_preserved,
    random_text,
    make_df,
    with_clashing_columns,
)
from tests.support import records


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_typos(rng: random.Random, line: str) -> str:
    for _ in range(rng.randint(0, 3)):
        index = rng.choice(
            [0, len(line), rng.randint(0, len(line)), rng.randint(0, len(line))]
        )
        line = (
            line[:index]
            + rng.choice(["", "a", "b", "é", "😀", " "])
            + line[index + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_dedup_lines_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abé😀 ", k=length))
        for length in (0, 1, 2, 3, 5, 8, 13, 24, 25, 49, 75)
    ]
    base_lines += ["a" * 30, "ab" * 20]
    docs = [
        (doc_id, [add_typos(rng, rng.choice(base_lines)) for _ in range(8)])
        for doc_id in range(40)
    ]
    docs_df = make_df(
        spark, [(doc_id, "\n".join(lines)) for doc_id, lines in reversed(docs)]
    )
    actual = {row["doc_id"]: row for row in records(dedup_lines(docs_df, max_edits))}

    first_seen = {}
    for doc_id, lines in docs:
        expected_lines, expected_removed = [], []
        for line_no, line in enumerate(lines):
            candidates = (
                other
                for other in first_seen
                if abs(len(other) - len(line)) <= max_edits
            )
            matches = (
                other for other in candidates if edit_distance(line, other) <= max_edits
            )
            first_match = line if line in first_seen else next(matches, None)
            if first_match is None or not line.strip():
                expected_lines.append(line)
            else:
                expected_removed.append(
                    (
                        line_no,
                        *first_seen[first_match],
                        edit_distance(line, first_match),
                    )
                )
            if line.strip():
                first_seen.setdefault(line, (doc_id, line_no))
        assert actual[doc_id]["text"] == "\n".join(expected_lines)
        assert [
            tuple(line.values()) for line in actual[doc_id]["removed"]
        ] == expected_removed


def test_very_long_lines_are_compared_without_truncation(spark):
    line = random_text(1, 60_000)
    separator = "=" * 50_000
    one_edit = line[:300_001] + line[300_002:]
    two_edits = "!" + line[1:-1] + "!"
    docs_df = make_df(
        spark, list(enumerate([line, one_edit, two_edits, separator, separator + "="]))
    )
    assert sorted(
        row["doc_id"] for row in records(drop_repeated_lines(docs_df).select("doc_id"))
    ) == [0, 2, 3]


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (None, "menu\nno id"),
        (1, None),
        (2, ""),
        (3, " \n\n "),
        (4, "menu\n\nbody"),
        (4, "menu\n\nbody"),
    ]
    rows += [(5, "menus\n \nmenu\n"), (6, "same id\nleft"), (6, "same id\nright")]
    actual = records(
        dedup_lines(with_clashing_columns(make_df(spark, rows), "Removed"))
    )
    texts = sorted((row["doc_id"] or 0, row["text"]) for row in actual)
    assert texts[:-2] == [
        (0, "no id"),
        (1, None),
        (2, ""),
        (3, " \n\n "),
        *[(4, "menu\n\nbody")] * 2,
        (5, " \n"),
    ]
    assert sum("same id" in text for _, text in texts[-2:]) == 1
    assert clashing_columns_preserved(actual) and all(
        isinstance(row["removed"], list) for row in actual
    )


def test_duplicate_rows_list_each_removed_line_once(spark):
    actual = records(
        dedup_lines(
            make_df(spark, [(1, "header"), *[(2, "header\nheaders\nbody")] * 3])
        )
    )
    assert sorted((row["text"], len(row["removed"])) for row in actual) == [
        *[("body", 2)] * 3,
        ("header", 0),
    ]


def test_handles_empty_input_and_uses_no_python_udfs(spark, monkeypatch):
    plans = []
    original_write = type(spark.range(0)).write

    def write_spy(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_write.fget(df)

    monkeypatch.setattr(type(spark.range(0)), "write", property(write_spy))
    assert records(dedup_lines(make_df(spark, []))) == []
    assert plans and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Arrow", "Pandas")
    )
