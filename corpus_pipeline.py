"""Pipeline from raw documents to training batches: quality filtering, line dedup, near dedup, mixing and packing.

Each stage reads the output of the previous one. All stages except the last preserve the input columns, whatever
their names; ``n_chars`` is recomputed when the text changes.

The first stage filters out null and empty texts. If passed directly to a later stage, they pass both dedup stages,
are excluded from the mix, and are packed as a sequence with no batch. Texts of any length are processed in full. Null
ids sort last, a null source is treated as a separate source, and ties between ids are broken by a hash. Near dedup
keeps one copy of rows that are identical in all columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.llm.corpus import read_corpus_table, read_and_repartition
from hubscape.llm.jobs import rotating_weights
from hubscape.llm.line_dedup import drop_repeated_lines
from hubscape.llm.mixing import mix_sources
from hubscape.llm.near_dedup import drop_near_duplicates
from hubscape.llm.packing import pack_by_length
from hubscape.llm.quality import drop_poor_quality, learn_quality_rules
from hubscape.llm.tokens import load_bpe_tokenizer
from hubscape.sources.outputs import Output


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from the ``labels`` table."""
    return drop_poor_quality(
        docs, learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and drop documents that lose all their words."""
    return _update_char_count(drop_repeated_lines(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to match source weights cycling through 1, 2, 3. Copies keep their id."""
    return _update_char_count(mix_sources(docs, rotating_weights).documents())


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each token sequence a length bucket and a position in a batch."""
    return pack_by_length(docs, load_bpe_tokenizer()).sequences()


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet and read back. An interrupted run resumes after its last completed
    stage when restarted with the same ``output_dir``.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Output(spark, output_dir)["corpus_pipeline"].resumable_run(sf_dir) as results:
        for name, stage in STAGES:
            if not results[name].exists():
                results[name].write_table(stage(spark, docs, sf_dir))
            docs = read_and_repartition(spark, results[name].current())
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
