"""Versioned storage for job outputs.

A dataset is stored at ``<output_dir>/<name>/v00000001``. A rerun writes the next version and readers use the
latest committed one, so overwrites are atomic: a run that fails partway leaves the previous version current.
External readers use ``<output_dir>/<name>/CURRENT``, a text file containing that version's directory name.
This module never deletes data; cleanup of superseded versions is left to the storage retention policy.
"""

import hashlib
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from hubscape.session import run_concurrently, scratch_folder
from hubscape.sources import filesystem
from hubscape.sources.csv_format import write_csv
from hubscape.sources.tables import table_path

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_SUCCESS"
POINTER = "CURRENT"
REUSE_SETTING = "spark.hubscape.reuse.dir"

_VERSION_NAME = re.compile(r"v(\d{8})(?:-(.+))?")


class Version(NamedTuple):
    """A numbered version directory of a dataset."""

    number: int
    label: str
    path: str


class Output:
    """A job's output directory or a dataset within it: ``Output(spark, path)["mart"].write_table(df)``.

    If no path is given, a new directory under the cluster's shared checkpoint directory is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/") if path else scratch_folder(spark)

    def __getitem__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path}/{name}")

    def versions(self, label: str | None = None) -> Iterator[Version]:
        """Yield committed versions, newest first, optionally filtered by ``label``."""
        for version in reversed(self._started_versions()):
            if label in (None, version.label) and self._is_complete(version):
                yield version

    def exists(self) -> bool:
        """Return whether a committed version exists."""
        return next(self.versions(), None) is not None

    def current(self) -> str:
        """Return the path of the latest committed version."""
        for version in self.versions():
            return version.path
        raise FileNotFoundError(f"no complete result at {self.path}")

    def read_table(self) -> DataFrame:
        """Read the current version as Parquet."""
        return self.spark.read.parquet(self.current())

    def write_table(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        label: str = "",
        rows_per_file: int | None = None,
    ) -> DataFrame:
        """Write a new version as Parquet and return a DataFrame backed by the written files."""
        write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        with self.new_version(label) as path:
            df.write.options(**write_options).parquet(
                path, partitionBy=list(partition_by)
            )
            written_df = (
                self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
            )
            if partition_by and written_df.isEmpty():
                # An empty partitioned write creates no data files; add one so readers can infer the schema.
                written_df.write.parquet(path, mode="append")
        return written_df

    def write_data_folder(
        self, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write a new version as a directory of named tables that jobs can use as their ``data_dir``."""
        with self.new_version() as path:
            paths = {name: table_path(path, name) for name in tables}
            run_concurrently(
                self.spark,
                *(
                    partial(df.write.parquet, paths[name])
                    for name, df in tables.items()
                ),
            )
        return {
            name: self.spark.read.schema(df.schema).parquet(paths[name])
            for name, df in tables.items()
        }

    def read_data_folder(self, *names: str) -> list[DataFrame]:
        """Read tables written by :meth:`write_data_folder`, all from the same version."""
        version_dir = self.current()
        return [
            self.spark.read.parquet(table_path(version_dir, name)) for name in names
        ]

    def write_json(self, df: DataFrame) -> str:
        """Write a new version as JSON Lines, keeping null fields and leaving non-ASCII text unescaped."""
        with self.new_version() as path:
            df.write.json(path, ignoreNullFields=False)
        return path

    def write_lines(self, df: DataFrame) -> str:
        """Write a single-column DataFrame to a new version as text, one line per row."""
        with self.new_version() as path:
            df.write.text(path)
        return path

    def write_csv(self, df: DataFrame, encoding: str) -> str:
        """Write a new version as spreadsheet-compatible CSV."""
        with self.new_version() as path:
            write_csv(df, path, encoding)
        return path

    def reuse_or_build(
        self, build: Callable[[], DataFrame], partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the current table, first writing the result of ``build()`` if no committed version exists."""
        return (
            self.read_table()
            if self.exists()
            else self.write_table(build(), partition_by)
        )

    @contextmanager
    def resumable_run(self, *run_args: object) -> Iterator[Self]:
        """Yield an output directory for the stages of a run.

        If the latest run had the same ``run_args`` and did not finish, resume in its directory, keeping
        its completed stages. Otherwise start in an empty directory.
        """
        label = hashlib.sha256(repr(run_args).encode()).hexdigest()[:12]
        latest = next(reversed(self._started_versions()), None)
        can_resume = (
            latest is not None
            and latest.label == label
            and not self._is_complete(latest)
        )
        path = latest.path if can_resume else self._next_path(label)
        filesystem.create_marker(self.spark, f"{path}/_STARTED")
        yield type(self)(self.spark, path)
        self._put_in_force(path)

    def latest_run(self) -> Self:
        """Return the output of the most recently started run, whether or not it finished."""
        for version in reversed(self._started_versions()):
            return type(self)(self.spark, version.path)
        raise FileNotFoundError(f"no run at {self.path}")

    @contextmanager
    def new_version(self, label: str = "") -> Iterator[str]:
        """Yield the path of the next version and commit it if the block exits without an error."""
        path = self._next_path(label)
        yield path
        self._put_in_force(path)

    def _put_in_force(self, path: str) -> None:
        # Spark writes the success marker itself unless that is disabled on the cluster.
        filesystem.create_marker(self.spark, f"{path}/{COMPLETE_MARKER}")
        filesystem.write_text(
            self.spark, f"{self.path}/{POINTER}", path.rpartition("/")[2]
        )

    def _next_path(self, label: str) -> str:
        number = (
            max((version.number for version in self._started_versions()), default=0) + 1
        )
        return f"{self.path}/v{number:08d}" + (f"-{label}" if label else "")

    def _started_versions(self) -> list[Version]:
        matches = map(
            _VERSION_NAME.fullmatch, filesystem.child_names(self.spark, self.path)
        )
        return [
            Version(int(match[1]), match[2] or "", f"{self.path}/{match[0]}")
            for match in matches
            if match
        ]

    def _is_complete(self, version: Version) -> bool:
        return filesystem.exists(self.spark, f"{version.path}/{COMPLETE_MARKER}")


def reusable_output(spark: SparkSession, name: str) -> Output | None:
    """Return the output directory configured by :data:`REUSE_SETTING` if it contains the dataset ``name``."""
    reuse_dir = spark.conf.get(REUSE_SETTING, None)
    if not reuse_dir or not Output(spark, reuse_dir)[name].exists():
        return None
    log.info("reusing %s from %s", name, reuse_dir)
    return Output(spark, reuse_dir)
