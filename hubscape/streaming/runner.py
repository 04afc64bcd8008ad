"""Helpers for starting streaming queries and replaying stored tables as streams.

Late data is always accepted, so the queries use no watermark and their state grows with the number of keys.
State is therefore kept on disk in RocksDB, unless the session configures its own state store provider.
"""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hubscape.session import checkpoint
from hubscape.sources import filesystem
from hubscape.sources.outputs import Output
from hubscape.sources.tables import SCHEMAS, read_table, table_path

REPLAY_BATCHES = 3
BATCH_BYTES_PER_CORE = 512 * 2**20

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()


def read_stream(
    spark: SparkSession, path: str, table_name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from the directory ``path`` using the declared schema of ``table_name``."""
    read_options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**read_options)
        .parquet(path)
    )


def replay_table(
    data_dir: str, table_name: str, output: Output, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a table for backfills in about ``num_batches`` micro-batches, or more if they would be too large.

    A directory is streamed in place, so later runs pick up newly added files. A single file is
    split once into consecutive chunks, with its rows unchanged.
    """
    spark = output.spark
    path = table_path(data_dir, table_name)
    if not filesystem.is_folder(spark, path):
        staging = output[f"replay_{table_name}"]
        df = read_table(spark, data_dir, table_name)
        if not staging.exists():
            staging.write_table(df, rows_per_file=math.ceil(df.count() / num_batches))
        path = staging.current()
    batch_bytes = filesystem.total_bytes(spark, path) // num_batches + 1
    return read_stream(
        spark,
        path,
        table_name,
        min(batch_bytes, BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism),
    )


def start(
    writer: DataStreamWriter, checkpoint_dir: Output, interval: str | None
) -> StreamingQuery:
    """Start or resume a query that checkpoints its offsets and state to ``checkpoint_dir``.

    With a trigger ``interval`` such as ``"1 minute"`` it keeps running; otherwise it stops once it has caught up.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _QUERY_START_LOCK, _use_rocksdb_state_store(checkpoint_dir.spark):
        return (
            writer.option("checkpointLocation", checkpoint_dir.path)
            .trigger(**trigger)
            .start()
        )


def start_merge_query(
    changes: DataFrame,
    merge_fn: Callable[[DataFrame, str], None],
    checkpoint_dir: Output,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's changed rows to ``merge_fn``, with a label that is stable across retries."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch commits its state, which must happen even if ``merge_fn`` skips it as a retry.
        merge_fn(checkpoint(batch_df), f"batch-{batch_id}")

    return start(
        changes.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint_dir,
        interval,
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    # A query copies the session config when it starts, so these settings are only needed during startup.
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
