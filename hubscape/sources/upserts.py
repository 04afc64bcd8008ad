"""A Parquet table that supports upserts, for monthly loads and streaming micro-batches."""

from collections.abc import Callable, Sequence
from datetime import date
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubscape.operators.groups import lookup_join, tasks_for, top_rows
from hubscape.sources.filesystem import child_names
from hubscape.sources.outputs import Output, Version

REMOVED = "_removed"

_SEQUENCE = "_sequence"
_SNAPSHOT = "snapshot"
_MONTH = "stored_month"


class UpsertTable:
    """A merge-on-read table: merges write only changed rows, and reads return the latest row per key.

    Each merge writes one delta directory that becomes visible on commit, so merges are atomic. They are also
    idempotent: a merge whose label has already been committed is a no-op.
    After more than ``compact_after`` merges, the deltas are compacted into a snapshot to keep reads fast.

    Setting ``dated_by`` to a key column partitions the table by month. Reads can then prune partitions, and a
    snapshot contains only the months that changed since the previous one.

    Shuffle partitions are sized by row count, because Spark uses compressed size and these rows compress very well.
    Rows are shuffled by all keys, or only by the ``shuffled_by`` keys, whose groups must then be small.
    """

    def __init__(
        self,
        output: Output,
        schema: str,
        keys: Sequence[str],
        compact_after: int = 32,
        dated_by: str | None = None,
        shuffled_by: Sequence[str] = (),
    ) -> None:
        self.output = output
        self.schema = schema
        self.keys = list(keys)
        self.compact_after = compact_after
        self.dated_by = dated_by
        self.shuffled_by = list(shuffled_by or keys)

    def applied(self, label: str) -> bool:
        """Return whether a merge with this label has been committed."""
        return next(self.output.versions(label), None) is not None

    def labels(self) -> list[str]:
        """Return the labels of all committed merges, newest first."""
        return [
            version.label
            for version in self.output.versions()
            if version.label != _SNAPSHOT
        ]

    def read(
        self,
        where: Column | None = None,
        matching: DataFrame | None = None,
        days: Sequence[date] | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally filtered by ``where`` and semi-joined with ``matching``.

        Both filters run before deduplication, so they may use only columns that never change for a key.
        ``days`` is an inclusive (start, end) date range used to prune monthly partitions if ``dated_by`` is set.
        Callers that also repartition by ``shuffled_by`` can reuse the shuffle by passing their ``num_partitions``.
        """
        return (
            self._newest_rows(self._paths_of(days), where, matching, num_partitions)
            .filter(f"not {REMOVED}")
            .drop(REMOVED)
        )

    def stored_rows(self, days: Sequence[date] | None = None) -> int:
        """Count stored rows, including superseded ones, as a cheap upper bound on the row count of :meth:`read`."""
        return self._scan(self._paths_of(days)).count()

    def merge(self, changes: DataFrame, label: str) -> None:
        """Upsert one row per key. Rows with :data:`REMOVED` set to true delete their key instead.

        ``changes`` is written without repartitioning.
        """
        if self.applied(label):
            return
        self._append(changes, label)
        if len(deltas := self._recent_merges()) <= self.compact_after:
            return
        if self.dated_by:
            changed_months = {
                month for version in deltas for month in self._months(version)
            }
            # Keep tombstones, or a month whose rows were all deleted would fall back to an older snapshot.
            self._append(
                self._newest_rows(self._live_paths(changed_months.__contains__)),
                _SNAPSHOT,
            )
        else:
            self._append(self.read(), _SNAPSHOT)

    def _newest_rows(
        self,
        paths: list[str],
        where: Column | None = None,
        matching: DataFrame | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        df = unfiltered_df = self._scan(paths)
        if not paths:
            return df.drop(_SEQUENCE)
        columns = df.columns[:-1]
        if where is not None:
            df = df.filter(where)
        if matching is not None:
            df = lookup_join(df, matching.distinct(), matching.columns, "left_semi")
        if len(paths) > 1:
            df = df.repartition(
                num_partitions or tasks_for(unfiltered_df.count()), *self.shuffled_by
            )
            df = top_rows(df, self.keys, [F.desc(_SEQUENCE)])
        return df.select(*columns)

    def _scan(self, paths: list[str]) -> DataFrame:
        df = self.output.spark.read.schema(
            f"{self.schema}, {REMOVED} boolean, {_SEQUENCE} int"
        ).parquet(*paths)
        return df if paths else df.limit(0)

    def _append(self, df: DataFrame, label: str) -> None:
        latest = next(self.output.versions(), None)
        is_removed = F.col(REMOVED) if REMOVED in df.columns else F.lit(False)
        df = df.withColumns(
            {REMOVED: is_removed, _SEQUENCE: F.lit(latest.number + 1 if latest else 1)}
        )
        if self.dated_by:
            df = df.withColumn(_MONTH, F.date_format(self.dated_by, "yyyy-MM"))
        self.output.write_table(df, [_MONTH] if self.dated_by else [], label)

    def _recent_merges(self) -> list[Version]:
        return list(
            takewhile(
                lambda version: version.label != _SNAPSHOT, self.output.versions()
            )
        )

    def _paths_of(self, days: Sequence[date] | None) -> list[str]:
        return self._live_paths(
            lambda month: not days or str(days[0])[:7] <= month <= str(days[1])[:7]
        )

    def _live_paths(self, month_filter: Callable[[str], bool]) -> list[str]:
        deltas = self._recent_merges()
        snapshots = self.output.versions(_SNAPSHOT)
        if not self.dated_by:
            return [
                version.path for version in (*deltas, next(snapshots, None)) if version
            ]
        latest_snapshots = {
            month: version
            for version in reversed(list(snapshots))
            for month in self._months(version)
        }
        partitions = [
            *(
                (month, version)
                for version in deltas
                for month in self._months(version)
            ),
            *latest_snapshots.items(),
        ]
        return [
            f"{version.path}/{_MONTH}={month}"
            for month, version in partitions
            if month_filter(month)
        ]

    def _months(self, version: Version) -> list[str]:
        names = child_names(self.output.spark, version.path)
        return [
            name.removeprefix(f"{_MONTH}=")
            for name in names
            if name.startswith(f"{_MONTH}=")
        ]
