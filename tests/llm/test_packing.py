import base64
from itertools import combinations

import numpy as np
import pytest

from hubscape.llm.packing import optimal_boundaries, pack_by_length
from hubscape.llm.tokens import load_bpe_tokenizer
from tests.llm.support import random_text, make_df, with_clashing_columns
from tests.support import group_rows, records


@pytest.mark.parametrize("seed", range(12))
def test_bucket_boundaries_minimize_padding(seed):
    rng = np.random.default_rng(seed)
    num_buckets = 1 + seed % 5
    lengths = np.sort(rng.choice(200, 13, replace=False)) + 1
    counts = rng.integers(1, 50, 13) ** 2

    def padded_size(boundaries) -> int:
        return np.array(boundaries)[np.searchsorted(boundaries, lengths)] @ counts

    actual = optimal_boundaries(lengths, counts, num_buckets)
    assert len(actual) == num_buckets
    assert padded_size(actual) == min(
        padded_size([*inner, lengths[-1]])
        for inner in combinations(lengths[:-1], num_buckets - 1)
    )


def test_batches_respect_token_budget_and_preserve_all_tokens(spark):
    texts = {doc_id: random_text(doc_id, 1 + doc_id**2 % 37) for doc_id in range(300)}
    packing = pack_by_length(
        make_df(spark, list(texts.items())),
        list,
        max_length=100,
        buckets=4,
        batch_tokens=900,
    )
    batches = {row["batch"]: row for row in records(packing.batches(pad_id=-1))}
    assert sorted(batches) == list(range(len(batches))) and len(packing.boundaries) == 4

    for (length,), bucket in group_rows(
        [batches[batch_id] for batch_id in sorted(batches)], "padded_length"
    ).items():
        assert all(len(ids) == length for batch in bucket for ids in batch["input_ids"])
        assert all(len(batch["lengths"]) == 900 // length for batch in bucket[:-1])
        assert len(bucket[-1]["lengths"]) <= 900 // length

    reconstructed = dict.fromkeys(texts, b"")
    for row in sorted(records(packing.sequences()), key=lambda row: row["first_token"]):
        ids = batches[row["batch"]]["input_ids"][row["position"]]
        assert row["padded_length"] == min(
            bound for bound in packing.boundaries if bound >= row["n_tokens"]
        )
        assert set(ids[row["n_tokens"] :]) <= {-1}
        reconstructed[row["doc_id"]] += bytes(ids[: row["n_tokens"]])
    assert reconstructed == {doc_id: text.encode() for doc_id, text in texts.items()}


def test_tokenizer_merges_within_words_for_any_text_length(tmp_path):
    tokens = [*(bytes([value]) for value in range(256)), b"ab", b" ab"]
    (path := tmp_path / "small.tiktoken").write_bytes(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    encode = load_bpe_tokenizer(str(path))
    assert (
        encode(b"") == [] and encode(b"ab" + b" ab" * 20_000) == [256] + [257] * 20_000
    )
    assert len(encode(b" " * 10**6)) == len(encode(b"x" * 10**6)) == 10**6


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "abc"),
        (4, "abc"),
        (4, "abc"),
        (5, "x" * 500_001),
    ]
    docs_df = with_clashing_columns(make_df(spark, rows), "batch", "length")
    actual = records(
        pack_by_length(docs_df, list, max_length=1000, batch_tokens=2000).sequences()
    )
    assert sorted(row["doc_id"] for row in actual if row["batch"] is None) == [1, 2]
    assert (
        sorted(row["n_tokens"] for row in actual) == [0, 0, 1, 3, 3, 3] + [1000] * 500
    )
    assert (
        len({(row["batch"], row["position"]) for row in actual if row["n_tokens"]})
        == 504
    )


def test_empty_input_produces_no_batches(spark):
    packing = pack_by_length(make_df(spark, []), list)
    assert (
        packing.boundaries
        == records(packing.sequences())
        == records(packing.batches(0))
        == []
    )
