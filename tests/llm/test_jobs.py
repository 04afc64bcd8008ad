"""Tests that run the LLM jobs on the sample tables."""

import zlib
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest

from hubscape.catalog import get_module_jobs
from hubscape.llm import jobs
from hubscape.llm.license_texts import TEMPLATES
from hubscape.llm.quality import (
    evaluate_quality,
    load_quality_rules,
    save_quality_rules,
)
from hubscape.session import run_concurrently
from hubscape.sources.outputs import Output
from tests.llm.support import run_reference_sql, read_sample_rows
from tests.support import assert_same_rows, group_rows, records


@pytest.fixture(scope="module")
def documents(small_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_sample_rows(small_dir, "documents")}


@pytest.mark.parametrize(
    "job, definition",
    [
        (jobs.warc_round_trip, "archived_pages"),
        (jobs.near_duplicates, "near_duplicate_groups"),
        (jobs.quality_rules, "text_counts"),
    ],
)
def test_job_matches_reference_sql(spark, small_dir, job, definition):
    expected = run_reference_sql(
        definition,
        **{name: f"{small_dir}/{name}.parquet" for name in ("documents", "pages")},
    )
    assert_same_rows(records(job(spark, small_dir).select(*expected[0])), expected)


def test_nearest_neighbours_meet_recall_target(spark, small_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_sample_rows(small_dir, "embeddings")
    }
    actual = records(jobs.nearest_neighbours(spark, small_dir))
    expected = {
        (query, neighbour)
        for query in vectors
        if query % 100 == 0
        for neighbour in sorted(
            vectors.keys() - {query},
            key=lambda i: np.linalg.norm(vectors[i] - vectors[query]),
        )[:10]
    }
    assert (
        len(actual) == len(expected)
        and np.mean([(row["query_id"], row["vec_id"]) in expected for row in actual])
        >= 0.9
    )


def test_quality_rules_generalize_from_a_third_of_the_labels(spark, small_dir):
    predictions = {
        row["doc_id"]: row["kept"]
        for row in records(jobs.quality_rules(spark, small_dir, max_examples=130))
    }
    assert (
        np.mean(
            [
                predictions[label["doc_id"]] == label["quality"]
                for label in read_sample_rows(small_dir, "labels")
            ]
        )
        > 0.93
    )


def test_saved_quality_rules_reproduce_job_output(spark, small_dir, tmp_path):
    job_rows = records(jobs.quality_rules(spark, small_dir, str(tmp_path)))
    output = Output(spark, str(tmp_path))["quality_rules"]
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert any(row["rule"] for row in job_rows)
    assert_same_rows(
        records(
            evaluate_quality(docs_df, load_quality_rules(output)).select(*job_rows[0])
        ),
        job_rows,
    )
    save_quality_rules([], output)
    assert load_quality_rules(output) == []


def test_language_id_is_accurate_on_held_out_documents(spark, small_dir, documents):
    actual = records(jobs.language_id(spark, small_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0)
        for row in actual
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == documents[row["doc_id"]]["lang"]
                for row in actual
                if row["held_out"]
            ]
        )
        > 0.95
    )


def test_every_source_meets_its_target(spark, small_dir, documents):
    actual = records(jobs.source_mix(spark, small_dir))
    total_words = sum(len(row["text"].encode().split()) for row in documents.values())
    sources = sorted(group_rows(actual, "source").items())
    weights = [1 + index % 3 for index in range(len(sources))]
    for weight, (_, rows) in zip(weights, sources):
        assert sum(row["taken"] for row in rows) == pytest.approx(
            total_words * weight / sum(weights), abs=0.5
        )
    assert len(actual) == len(documents) and all(
        row["taken"] <= 3 * row["size"] for row in actual
    )


def test_license_scan_detects_notices_without_false_positives(
    spark, small_dir, documents
):
    licenses_by_doc = {
        row["doc_id"]: row["licenses"]
        for row in records(jobs.license_scan(spark, small_dir))
    }
    for doc_id, row in documents.items():
        assert {
            template.license for template in TEMPLATES if template.text in row["text"]
        } <= set(licenses_by_doc[doc_id])
        assert (
            not licenses_by_doc[doc_id]
            or "licens" in row["text"].lower()
            or "rights" in row["text"].lower()
        )
    assert any(licenses_by_doc.values())


def test_shard_sizes_are_within_one_document_of_the_mean(spark, small_dir, documents):
    actual = records(jobs.kd_tree_shards(spark, small_dir))
    texts = {doc_id: row["text"].encode() for doc_id, row in documents.items()}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text))
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in actual)
        == expected
    )
    sizes = np.bincount(
        [row["shard"] for row in actual], [row["size"] for row in actual]
    )
    assert len(sizes) == 40 and np.abs(sizes - sizes.mean()).max() < max(
        row["size"] for row in actual
    )


def test_every_job_runs_on_empty_tables(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{tiny_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    results = run_concurrently(
        spark,
        *(partial(job, spark, str(tmp_path)) for job in get_module_jobs(jobs).values()),
    )
    assert len(results) == 10 and all(df.isEmpty() for df in results)
