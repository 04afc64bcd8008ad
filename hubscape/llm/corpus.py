"""Shared utilities for the corpus operators: table readers, word patterns and document keys.

A documents table has at least ``doc_id`` and ``text``. Ids may be null or duplicated, so operators identify rows
by :data:`KEY`: the id (nulls last) and a hash of the whole row. Input columns are nested in a struct to avoid name
collisions with intermediate columns. A result column replaces any input column with the same name.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hubscape.operators.groups import top_rows
from hubscape.sources import filesystem
from hubscape.sources.tables import table_path

# Words are delimited by ASCII whitespace, matching the behaviour of bytes.split() in Python tasks.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY = ("doc", "tie")
MISSING_ID = 2**63 - 1

_MIN_SPLIT_BYTES = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return read_and_repartition(spark, table_path(data_dir, name))


def read_and_repartition(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet data for compute-heavy processing, repartitioning if it is too small to use all cores."""
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if filesystem.total_bytes(spark, path) < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Convert each document to the :data:`KEY` columns plus ``row``, a struct of all input columns."""
    metadata_columns = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in docs.columns
        if name.lower() != "text"
    ]
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID)).alias("doc"),
        F.xxhash64("text", F.to_json(F.struct(*metadata_columns))).alias("tie"),
        F.struct("*").alias("row"),
    )


def to_distinct_keyed_rows(docs: DataFrame) -> DataFrame:
    """Apply :func:`to_keyed_rows` and deduplicate rows that are identical in all columns."""
    return top_rows(to_keyed_rows(docs), KEY, ["tie"])


def unpack_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct. Each column in ``results`` replaces the field of the same name or is appended."""
    columns = [
        (
            results.pop(name.lower()).alias(name.lower())
            if name.lower() in results
            else F.col("row")[name].alias(name)
        )
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*columns, *(value.alias(name) for name, value in results.items()))


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]
