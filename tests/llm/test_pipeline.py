from collections import Counter

import pytest

import corpus_pipeline
from hubscape.llm.tokens import load_bpe_tokenizer
from hubscape.sources.outputs import Output
from tests.llm.support import (
    run_reference_sql,
    clashing_columns_preserved,
    random_text,
    read_sample_rows,
    make_df,
    with_clashing_columns,
)
from tests.support import failing_on_call, records

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, random_text(3, 60)),
    (4, random_text(4, 50_000)),
    *[(5, random_text(5, 60))] * 2,
]
EDGE_CASE_ROWS += [(5, random_text(6, 60)), (7, random_text(6, 60))]

# Expected document IDs from each stage for EDGE_CASE_ROWS, with 0 representing the null ID.
EDGE_CASE_RESULTS = {
    "quality_rules": [0, 4, 5, 5, 5, 7],
    "line_dedup": [0, 1, 2, 4, 5, 5, 5],
    "near_dedup": [0, 1, 2, 4, 5, 5],
    "source_mix": [0, 4, 5, 5, 5, 7],
    "packing": [0, 1, 2, 4, 5, 5, 5, 7],
}


def test_resumed_pipeline_passes_each_stage_output_to_the_next(
    spark, small_dir, tmp_path
):
    documents = {row["doc_id"]: row for row in read_sample_rows(small_dir, "documents")}
    with failing_on_call(corpus_pipeline, "drop_near_duplicates", 1):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))
    sequences = records(corpus_pipeline.run(spark, small_dir, str(tmp_path)))
    outputs = Output(spark, str(tmp_path))["corpus_pipeline"].latest_run()
    assert all(
        len(list(outputs[name].versions())) == 1 for name, _ in corpus_pipeline.STAGES
    )
    filtered, line_deduped, near_deduped, mixed = (
        records(outputs[name].read_table()) for name, _ in corpus_pipeline.STAGES[:-1]
    )

    assert (
        len(documents)
        > len(filtered)
        > len(line_deduped)
        >= len(near_deduped)
        > len(documents) / 2
    )
    assert all(row == documents[row["doc_id"]] for row in filtered)
    assert all(
        list(row) == list(filtered[0]) and row["n_chars"] == len(row["text"])
        for row in line_deduped + mixed
    )
    assert (
        max(
            Counter(
                line
                for row in line_deduped
                for line in row["text"].split("\n")
                if line.strip()
            ).values()
        )
        == 1
    )
    groups = run_reference_sql(
        "near_duplicate_groups",
        documents=f"{outputs['line_dedup'].current()}/*.parquet",
    )
    assert sorted(row["doc_id"] for row in near_deduped) == sorted(
        row["doc_id"] for row in groups if row["kept"]
    )
    word_counts = [
        sum(len(row["text"].encode().split()) for row in rows)
        for rows in (near_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], abs=10) and len(
        {row["doc_id"] for row in mixed}
    ) < len(near_deduped)
    encode = load_bpe_tokenizer()
    assert sum(row["n_tokens"] for row in sequences) == sum(
        len(encode(row["text"].encode())) for row in mixed
    )


@pytest.mark.parametrize("name", EDGE_CASE_RESULTS)
def test_stage_handles_edge_case_rows_and_preserves_columns(spark, small_dir, name):
    docs_df = with_clashing_columns(
        make_df(spark, EDGE_CASE_ROWS, DOCUMENT_SCHEMA),
        "kept",
        "removed",
        "taken",
        "batch",
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_dir)
    actual = records(
        result_df.filter("first_token = 0") if name == "packing" else result_df
    )
    assert sorted(row["doc_id"] or 0 for row in actual) == EDGE_CASE_RESULTS[name]
    assert name == "packing" or (
        result_df.dtypes == docs_df.dtypes and clashing_columns_preserved(actual)
    )


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, [], "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
