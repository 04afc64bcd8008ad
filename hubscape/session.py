"""Spark session configuration and reliable checkpoints that survive executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hubscape.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs about a millisecond for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Directories created by checkpoint_as_table in this run. Only these are ever deleted.
_checkpoint_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the settings the jobs are tuned for. The jobs also run on any other session."""
    builder = SparkSession.builder.appName("hubscape").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which all executors can access.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or posixpath.normpath(urlsplit(configured_dir).path) not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hubscape-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` in the shared checkpoint directory and truncate the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write to Parquet so that the optimiser gets accurate size statistics.

    Iterative self-joins need this: a regular checkpoint inherits the size estimate of its
    plan, and every self-join squares that estimate.
    """
    path = scratch_folder(rows.sparkSession)
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _checkpoint_paths[table] = path
    return table


def release_checkpoints(*tables: DataFrame) -> None:
    """Delete the files backing :func:`checkpoint_as_table` results, which must not be read afterwards.

    Other DataFrames are ignored.
    """
    for table in tables:
        if path := _checkpoint_paths.pop(table, None):
            fs, hadoop_path = filesystem.resolve_hadoop_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 16
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
