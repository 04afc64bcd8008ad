"""Corpus jobs. Each job applies one operator to a full table in ``data_dir``.

If ``output_dir`` is set, jobs that fit a model or index save it there as ``vector_index``, ``quality_rules`` or
``language_model``.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.llm.corpus import read_corpus_table
from hubscape.llm.language import UNDETERMINED, identify_language, train_language_model
from hubscape.llm.licenses import scan_licenses
from hubscape.llm.line_dedup import dedup_lines
from hubscape.llm.minhash import MinHash
from hubscape.llm.mixing import mix_sources
from hubscape.llm.near_dedup import near_duplicate_groups
from hubscape.llm.packing import pack_by_length
from hubscape.llm.quality import (
    evaluate_quality,
    learn_quality_rules,
    save_quality_rules,
)
from hubscape.llm.sharding import assign_shards, document_bytes
from hubscape.llm.tokens import load_bpe_tokenizer
from hubscape.llm.vector_search import build_index
from hubscape.llm.warc import page_index, read_warc, write_warc
from hubscape.session import scratch_folder
from hubscape.sources.outputs import Output


def nearest_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    query_every: int = 100,
    k: int = 10,
    recall: float = 0.95,
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of those whose id is divisible by ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = build_index(vectors)
    if output_dir:
        index.save(Output(spark, output_dir)["vector_index"])
    return index.search(vectors.filter(F.col("vec_id") % query_every == 0), k, recall)


def line_dedup(spark: SparkSession, data_dir: str, max_edits: int = 1) -> DataFrame:
    """Deduplicate lines across the corpus, keeping first occurrences, and list each document's removed lines."""
    deduplicated = dedup_lines(
        _read_documents(spark, data_dir).select("doc_id", "text"), max_edits
    )
    return deduplicated.select(
        "doc_id", "text", F.size("removed").cast("long").alias("n_removed"), "removed"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with payload deduplication, then read the archives back and return the page index."""
    warc_dir = archive_dir or scratch_folder(spark)
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    index = page_index(read_warc(spark, warc_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return near_duplicate_groups(docs, MinHash(shingle_words, threshold))


def quality_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_examples: int = 20_000,
) -> DataFrame:
    """Compute each document's text statistics and evaluate quality rules learned from the ``labels`` table."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    rules = learn_quality_rules(
        docs, read_corpus_table(spark, data_dir, "labels"), max_examples
    )
    if output_dir:
        save_quality_rules(rules, Output(spark, output_dir)["quality_rules"])
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluate_quality(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Count the words sampled from each document for a mix with source weights cycling through 1, 2, 3."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text", "source")
    mix = mix_sources(docs, rotating_weights, share, max_epochs, seed=seed)
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def language_id(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 5,
    max_examples: int = 1000,
) -> DataFrame:
    """Predict each document's language, holding out about one in ``folds`` documents from training.

    ``rejected`` flags texts too far from the nearest language. Rows with a null id are neither held out nor trained on.
    """
    docs = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    model = train_language_model(docs.filter(~held_out), max_examples=max_examples)
    if output_dir:
        model.save(Output(spark, output_dir)["language_model"])
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        "score",
        (F.col("language") == UNDETERMINED).alias("rejected"),
    )


def length_bucket_packing(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Split documents into token sequences and assign each a length bucket, batch and position."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return pack_by_length(
        docs, load_bpe_tokenizer(tokenizer_path), max_length, buckets, batch_tokens
    ).sequences()


def license_scan(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.8
) -> DataFrame:
    """Detect the licenses in each document, with the position and wording differences of each notice."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return scan_licenses(docs, min_similarity=min_similarity).drop("text")


def kd_tree_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, splitting on language, source, size and id.

    Identical texts are grouped. The sharding strategy (``law``) is ``bytes``, so ``grown_shard`` is null: adding a
    shard would move the split boundaries. A null text has a size of 0 and a checksum of 0.
    """
    metadata = _read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        document_bytes(F.col("text")).alias("size"),
        F.zeroifnull(F.crc32("text")).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    assignments = assign_shards(
        metadata,
        ["lang", "source", "size", "doc_id"],
        "size",
        shards,
        group="text_hash",
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def rotating_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
    """Assign the weights 1, 2 and 3 to ``sources`` in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")
