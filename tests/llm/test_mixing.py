from collections import Counter

import numpy as np
import pytest

from hubscape.llm.jobs import rotating_weights
from hubscape.llm.mixing import allocate_capped_targets, mix_sources, permute_indices
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    clashing_columns_preserved,
    make_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, group_rows, records

SOURCE_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"
WEIGHTS = {"web": 1, "books": 2, "rare": 3}


def make_traceable_text(doc_id: int, num_words: int) -> str:
    """Generate text in which each word encodes its document ID and position."""
    return " ".join(f"{doc_id}:{position}" for position in range(num_words))


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 120 + ["books"] * 40 + ["rare"] * 4 + ["unwanted"] * 6
    return make_df(
        spark,
        [
            (n, make_traceable_text(n, 1 + n * 7 % 45), source)
            for n, source in enumerate(sources)
        ],
        SOURCE_DOCUMENT_SCHEMA,
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert allocate_capped_targets([10, 110, 480, 0], [2, 3, 1, 1], 1, 3) == [
        30,
        330,
        240,
        0,
    ]
    assert allocate_capped_targets([10, 20], [1, 1], 5, 3) == [30, 60]


@pytest.mark.parametrize("count", [1, 2, 5, 16, 17, 1000])
def test_permutations_contain_every_index_once(count):
    permutations = [
        permute_indices(
            np.arange(count), np.full(count, count), np.full(count, key, np.uint64)
        )
        for key in (7, 99)
    ]
    assert all(
        sorted(permutation) == list(range(count)) for permutation in permutations
    )
    assert count < 16 or (permutations[0] != permutations[1]).mean() > 0.5


def test_blocks_documents_and_usage_have_consistent_word_counts(docs):
    mix = mix_sources(docs, WEIGHTS, block_words=16, shard_blocks=40)
    usage = records(mix.usage())
    blocks = records(mix.blocks())
    word_counts = Counter(word for block in blocks for word in block["text"].split())
    assert word_counts == Counter(
        word for row in records(mix.documents()) for word in row["text"].split()
    )

    for (source,), rows in group_rows(usage, "source").items():
        assert sum(row["taken"] for row in rows) == round(rows[0]["target"])
        counts = [
            [
                word_counts[word]
                for word in make_traceable_text(row["doc_id"], row["size"]).split()
            ]
            for row in rows
        ]
        assert [sum(doc_counts) for doc_counts in counts] == [
            row["taken"] for row in rows
        ]
        assert (
            max(map(max, counts)) - min(map(min, counts)) <= 1
            and max(map(max, counts)) <= 3
        )
        assert (
            sum(
                len(block["text"].split()) != 16
                for block in blocks
                if block["source"] == source
            )
            <= 3
        )
    targets = {row["source"]: row["target"] for row in usage}
    assert (
        targets["books"] == pytest.approx(2 * targets["web"])
        and targets["unwanted"] == 0
    )

    assert sorted(block["shard"] * 40 + block["slot"] for block in blocks) == list(
        range(len(blocks))
    )
    book_block_counts = [
        sum(block["source"] == "books" for block in shard)
        for shard in group_rows(blocks, "shard").values()
    ]
    assert len(set(book_block_counts)) > 2


def test_mix_depends_on_seed_but_not_on_partitioning(docs):
    baseline, repartitioned, reseeded = (
        records(mix_sources(df, WEIGHTS, block_words=16, seed=seed).usage())
        for df, seed in ((docs, 0), (docs.repartition(3), 0), (docs, 1))
    )
    assert_same_rows(baseline, repartitioned)
    assert sorted(map(str, baseline)) != sorted(map(str, reseeded))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "Z"),
        (2, "", "Z"),
        (None, "a b", "a"),
        (4, make_traceable_text(4, 100_000), "é"),
    ]
    rows += [(5, "x  y\nz", None)] * 2
    mix = mix_sources(
        with_clashing_columns(make_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), "taken"),
        rotating_weights,
    )
    usage = sorted(
        (row["doc_id"] or 0, row["size"], row["target"], row["taken"])
        for row in records(mix.usage())
    )
    assert usage == [
        (0, 2, 6, 6),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (4, 100_000, 99_984, 99_984),
        *[(5, 3, 18, 9)] * 2,
    ]
    mixed = records(mix.documents())
    assert [row["text"] for row in mixed if row["doc_id"] == 5] == [
        "x  y\nz"
    ] * 6 and clashing_columns_preserved(mixed)


def test_empty_input_produces_empty_mix(spark):
    mix = mix_sources(make_df(spark, [], SOURCE_DOCUMENT_SCHEMA), rotating_weights)
    assert (
        records(mix.usage()) == records(mix.documents()) == records(mix.blocks()) == []
    )
