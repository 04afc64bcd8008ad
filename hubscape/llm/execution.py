"""Execution helpers for the corpus operators: checkpointing, Arrow UDFs and running totals over large groups."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from hubscape.operators.groups import repartition_by_keys
from hubscape.session import PARTITIONS_SETTING, checkpoint_as_table

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BLOOM_FILTER_WORDS = 2**21
_BATCH_ROWS = 4096
_BATCH_BYTES = 8 * 2**20


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it survives executor loss, and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return checkpoint_as_table(df)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples on the driver. The caller must bound the number of rows."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(_to_record_batch(rows, to_arrow_schema(spark_schema))), spark_schema
    )


def create_broadcast_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame with :func:`create_dataframe` and add a broadcast join hint."""
    return F.broadcast(create_dataframe(spark, rows, schema))


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, key_hash: Column, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose 64-bit ``key_hash`` is in ``lookup_df``, plus a few false positives; ``left_anti`` inverts this.

    This greatly reduces the text shuffled by a later join with ``lookup_df``. The Bloom filter uses a single hash and
    is broadcast as at most about two million 64-bit words, regardless of the size of ``lookup_df``.
    """
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BLOOM_FILTER_WORDS))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bloom_df),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) != 0),
        how,
    )


def apply_text_udf(
    text: Column, function: Callable[[bytes], Any], result_type: str
) -> Column:
    """Apply ``function`` to the UTF-8 bytes of each text in an Arrow UDF. Nulls are passed as empty bytes."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py() or b"") for value in texts], arrow_type)

    return F.arrow_udf(apply, data_type)(text.cast("binary"))


def map_rows(
    df: DataFrame, function: Callable[[Iterator[Any]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition as named tuples through ``function``, which must yield tuples matching ``schema``."""
    column_names = df.columns
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_cls = namedtuple("Record", column_names)
        records = (
            row
            for batch in batches
            for row in map(row_cls, *(column.to_pylist() for column in batch.columns))
        )
        buffer, buffer_size = [], 0
        for row in function(records):
            buffer.append(row)
            buffer_size += sum(
                len(value) for value in row if isinstance(value, (bytes, str, list))
            )
            if len(buffer) >= _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
                yield _to_record_batch(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        if buffer:
            yield _to_record_batch(buffer, arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[list], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to each group. The caller must bound group sizes. Small groups share an Arrow batch."""

    def process_groups(records: Iterator[Any]) -> Iterator[tuple]:
        for _, group in groupby(records, attrgetter(*keys)):
            yield from function(list(group))

    return map_rows(
        repartition_by_keys(df, keys).sortWithinPartitions(*keys),
        process_groups,
        schema,
    )


def with_offsets(
    df: DataFrame,
    group_key: str,
    order_hash: Column,
    tiebreakers: Sequence[str],
    size: Column,
    name: str,
) -> DataFrame:
    """Add column ``name``, the exclusive prefix sum of ``size`` per ``group_key``. The key must not be null.

    Rows are ordered by the 64-bit ``order_hash``, then by ``tiebreakers``. The leading hash bits split each group
    into buckets that are summed separately, so large groups are distributed across all tasks. Scans ``df`` twice.
    """
    bucket_bits = (4 * int(df.sparkSession.conf.get(PARTITIONS_SETTING))).bit_length()
    bucketed = df.withColumns(
        {
            "_order": order_hash,
            "_size": size,
            "_lane": F.shiftright(order_hash, 64 - bucket_bits),
        }
    )

    def sum_preceding(window) -> Column:
        return F.sum("_size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col("_size")

    totals = bucketed.groupBy(group_key, "_lane").agg(F.sum("_size").alias("_size"))
    starts = totals.select(
        group_key,
        "_lane",
        sum_preceding(Window.partitionBy(group_key).orderBy("_lane")).alias("_start"),
    )
    offsets = bucketed.withColumn(
        "_in_lane",
        sum_preceding(
            Window.partitionBy(group_key, "_lane").orderBy("_order", *tiebreakers)
        ),
    )
    return offsets.join(starts, [group_key, "_lane"]).select(
        *df.columns, F.expr("_start + _in_lane").alias(name)
    )


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(columns, schema)],
        schema=schema,
    )
