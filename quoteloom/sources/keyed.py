"""Merge-on-read upserts and deletes on Parquet: writes append changes and reads return the latest row per key."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    floor,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
)

from quoteloom.functions.ranges import covering_ranges, in_any_range
from quoteloom.functions.times import MINUTE
from quoteloom.operators.joins import lookup_join
from quoteloom.sources import files
from quoteloom.sources.log import COMMIT_COLUMN, CommitLog, Partitioning, label_of
from quoteloom.sources.scratch import cached

DELETED_COLUMN = "is_deleted"
KEY_LOCATION_COLUMN = "key_place"

_COMPACTION_PREFIX = "compaction."
_LIVE_FOLDERS_FILE = "_live_folders.json"


@dataclass(frozen=True, eq=False)
class KeyOrder:
    """Sort order for data files. ``place`` is the sort key; lookups merge values within ``grain`` into one range."""

    place: Column
    grain: int

    @classmethod
    def by_time(cls, time_col: str) -> "KeyOrder":
        return cls(unix_seconds(time_col), MINUTE)

    @classmethod
    def by_hash(cls, *columns: str) -> "KeyOrder":
        return cls(F.hash(*columns).cast("bigint"), 2**20)


class KeyedTable:
    """Table with one row per key, stored as a :class:`CommitLog` of changes.

    The current row for a key has the highest ``version`` values, with ties broken by the latest
    commit. A row's partition and its sort key in ``order`` must not change between versions.

    Lookups prune partitions by key and, if ``order`` is set, also skip Parquet pages outside the
    key ranges. Compaction is size-tiered: once a partition has ``compact_after`` recent commits of
    similar size, they are merged without rewriting older, much larger commits. Each row is
    therefore rewritten a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
        version: Sequence[str] = (),
        compact_after: int = 16,
        order: KeyOrder | None = None,
    ):
        self.log = CommitLog(
            spark,
            path,
            f"{schema}, {DELETED_COLUMN} BOOLEAN, {KEY_LOCATION_COLUMN} BIGINT",
            partitioning,
        )
        self.columns = self.log.columns[:-2]
        self.keys = list(keys)
        self.version = list(version)
        self.compact_after = compact_after
        self.order = order
        self._live: dict[str, list[str]] = {}
        self._commits_seen = 0
        self._sizes: dict[str, int] = {}

    @classmethod
    def in_time(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time_col: str,
        version: Sequence[str] = (),
    ) -> "KeyedTable":
        """Create a table partitioned by hour and sorted by the key column ``time_col``."""
        return cls(
            spark,
            path,
            schema,
            keys,
            Partitioning.by_hour(time_col),
            version,
            order=KeyOrder.by_time(time_col),
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partition values.

        Compacted partitions need no shuffle, and filters on key columns are pushed down to the scan.
        """
        return self._current(self.live_folders(partitions))

    def partition_values(self) -> list[str]:
        return list(self._live_by_partition())

    def matching(
        self, lookup_df: DataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows that match ``lookup_df`` on the ``on`` columns (the table key by default).

        ``lookup_df`` must include the columns used to derive the partition value and sort key.
        """
        keys = list(on or self.keys)
        return self._resolve(
            lookup_join(
                self._versions_near(lookup_df),
                lookup_df.select(keys).distinct(),
                keys,
                "left_semi",
            )
        )

    def written(self, label: str) -> DataFrame:
        """Return the rows upserted by the commit with this label."""
        return self._present(self.log.read(label))

    def deleted(self, label: str) -> DataFrame:
        """Return the rows deleted by the commit with this label."""
        return self.log.read(label).filter(DELETED_COLUMN).select(*self.columns)

    def around(self, label: str) -> DataFrame:
        """Return each key's row ``before`` and ``after`` the labelled commit, with an ``is_written`` flag.

        Partitions unaffected by the commit are read without comparing versions.
        """
        if (commit := self.log.find(label)) is None:
            raise KeyError(f"no write is labelled {label!r}")
        snapshot = self._replay(
            {}, [commit_id for commit_id in self.log.commits() if commit_id <= commit]
        )
        affected_partitions = [
            snapshot.pop(partition) for partition in self.log.partitions(commit)
        ]

        def get_latest_row(condition: Column) -> Column:
            latest = self._newest(condition)
            return when(~latest[DELETED_COLUMN], latest)

        versions_by_key = self._versions(affected_partitions).groupBy(self.keys)
        diff_df = versions_by_key.agg(
            get_latest_row(col(COMMIT_COLUMN) < commit).alias("before"),
            get_latest_row(lit(True)).alias("after"),
            bool_or(col(COMMIT_COLUMN) == commit).alias("is_written"),
        )
        unchanged_df = self._current(list(snapshot.values())).withColumn(
            DELETED_COLUMN, lit(False)
        )
        return diff_df.union(
            unchanged_df.select(*self.keys, self._values(), self._values(), lit(False))
        )

    def upsert(self, df: DataFrame, label: str) -> None:
        """Insert or replace the rows in ``df``, which must not contain duplicate keys."""
        self._commit(df.withColumn(DELETED_COLUMN, lit(False)), label)

    def delete(self, df: DataFrame, label: str) -> None:
        """Delete the rows in ``df``, which must have been read from this table."""
        self._commit(df.withColumn(DELETED_COLUMN, lit(True)), label)

    def apply(self, upserts_df: DataFrame, deletes_df: DataFrame, label: str) -> None:
        """Apply upserts and deletes for disjoint sets of keys in a single commit."""
        upserts_df = upserts_df.select(*self.columns, lit(False).alias(DELETED_COLUMN))
        self._commit(
            upserts_df.union(deletes_df.select(*self.columns, lit(True))), label
        )

    def replace(self, existing_df: DataFrame, new_df: DataFrame, label: str) -> None:
        """Upsert ``new_df`` and delete the rows in ``existing_df`` whose keys are not in ``new_df``."""
        if self.log.is_empty():
            self.upsert(new_df, label)
        else:
            with cached(new_df):
                self.apply(
                    new_df, existing_df.join(new_df, self.keys, "left_anti"), label
                )

    def fold(
        self, df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame], label: str
    ) -> None:
        """Merge ``df``, which must have one row per key, into the table.

        ``merge_fn`` receives the union of ``df`` and the matching stored rows and must return one row per key.
        """
        if self.log.is_empty():
            self.upsert(df, label)
        elif not self.log.is_done(label):
            with cached(df.select(*self.columns)) as changes_df:
                existing_df = self._versions_near(changes_df).join(
                    changes_df, self.keys, "left_semi"
                )
                self.upsert(
                    merge_fn(changes_df.union(self._resolve(existing_df))), label
                )

    def compact(self) -> None:
        """Compact each partition that spans multiple commits down to one row per key."""
        self.log.recover()
        self._merge(
            {
                partition: 0
                for partition, folders in self._live_by_partition().items()
                if len(folders) > 1
            }
        )

    def drop_partitions(self, partitions: Iterable[str], label: str) -> None:
        """Drop whole partitions without reading them. Their folders become superseded."""
        self.log.recover()
        dropped = set(partitions)
        snapshot = {
            value: folders
            for value, folders in self._live_by_partition().items()
            if value not in dropped
        }
        self.log.commit(
            _COMPACTION_PREFIX + label,
            lambda folder: self._write_snapshot(snapshot, folder),
        )

    def live_folders(
        self, partitions: Iterable[object] | None = None
    ) -> list[list[str]]:
        """Return the live folders of each given partition (all by default), oldest first."""
        snapshot = self._live_by_partition()
        selected_partitions = (
            snapshot
            if partitions is None
            else set(map(str, partitions)) & snapshot.keys()
        )
        return [list(snapshot[partition]) for partition in selected_partitions]

    def superseded_folders(self) -> list[str]:
        """Return the folders replaced by compaction, which a retention policy can expire."""
        all_folders = {
            folder
            for commit in self.log.commits()
            for folder in self.log.partitions(commit).values()
        }
        return sorted(all_folders.difference(*self.live_folders()))

    def _commit(self, changes_df: DataFrame, label: str) -> None:
        if not self.log.is_done(label):
            # Compact first so that the latest write, which a retry looks up, stays in the live folders.
            self._merge(self._due_merges())
            self.log.commit(
                label, lambda folder: self.log.write(self._arrange(changes_df), folder)
            )

    def _arrange(self, df: DataFrame) -> DataFrame:
        partitioned_df = self.log.arrange(
            df.withColumn(
                KEY_LOCATION_COLUMN, self.order.place if self.order else lit(None)
            )
        )
        return (
            partitioned_df.sortWithinPartitions(*self._file_order())
            if self.order
            else partitioned_df
        )

    def _file_order(self) -> list[str]:
        return (
            [self.log.partitioning.name, KEY_LOCATION_COLUMN]
            if self.log.partitioning
            else [KEY_LOCATION_COLUMN]
        )

    def _due_merges(self) -> dict[str, int]:
        """Return the compaction start index for each partition with enough recent folders of similar size."""
        start_indices = {}
        for partition, folders in self._live_by_partition().items():
            if len(folders) >= self.compact_after:
                sizes = [self._size_of(folder) for folder in folders]
                candidate_starts = range(len(folders) - self.compact_after + 1)
                if eligible_starts := [
                    i for i in candidate_starts if sizes[i] <= sum(sizes[i + 1 :])
                ]:
                    start_indices[partition] = eligible_starts[0]
        return start_indices

    def _size_of(self, folder: str) -> int:
        if folder not in self._sizes:
            self._sizes[folder] = files.get_folder_size(self.log.spark, folder)
        return self._sizes[folder]

    def _merge(self, start_indices: dict[str, int]) -> None:
        """Compact each given partition from its start index onward and snapshot the remaining live folders."""
        if not start_indices:
            return
        snapshot = self._live_by_partition()
        full_df = self._newest_rows(
            self._versions(
                snapshot[value] for value, i in start_indices.items() if i == 0
            )
        )
        # Partial compactions must retain tombstones because older folders may still contain the deleted keys.
        partial_df = self._newest_rows(
            self._versions(
                snapshot[value][i:] for value, i in start_indices.items() if i > 0
            )
        )
        merged_df = self._arrange(
            full_df.filter(~col(DELETED_COLUMN)).union(partial_df)
        )
        if self.order:
            merged_df = merged_df.repartitionByRange(
                *self._file_order()
            ).sortWithinPartitions(*self._file_order())
        remaining_folders = {
            value: folders[: start_indices.get(value)]
            for value, folders in snapshot.items()
        }

        def write_compaction(folder: str) -> None:
            self.log.write(merged_df, folder)
            self._write_snapshot(remaining_folders, folder)

        self.log.commit(_COMPACTION_PREFIX + uuid.uuid4().hex, write_compaction)

    def _write_snapshot(self, snapshot: dict[str, list[str]], folder: str) -> None:
        relative_paths = {
            value: [path.removeprefix(self.log.path) for path in paths]
            for value, paths in snapshot.items()
            if paths
        }
        files.write_text(
            self.log.spark, f"{folder}/{_LIVE_FOLDERS_FILE}", json.dumps(relative_paths)
        )

    def _live_by_partition(self) -> dict[str, list[str]]:
        new_commits = self.log.commits(self._commits_seen)
        self._live = self._replay(self._live, new_commits)
        self._commits_seen += len(new_commits)
        return self._live

    def _replay(
        self, snapshot: dict[str, list[str]], commits: list[str]
    ) -> dict[str, list[str]]:
        """Return the live folders after replaying ``commits``, skipping any before the last compaction."""
        if compactions := [
            commit
            for commit in commits
            if label_of(commit).startswith(_COMPACTION_PREFIX)
        ]:
            commits = commits[commits.index(compactions[-1]) :]
            manifest = json.loads(
                files.read_text(
                    self.log.spark,
                    f"{self.log.folder(commits[0])}/{_LIVE_FOLDERS_FILE}",
                )
            )
            snapshot = {
                partition: [self.log.path + path for path in paths]
                for partition, paths in manifest.items()
            }
        for commit in commits:
            for partition, folder in self.log.partitions(commit).items():
                snapshot.setdefault(partition, []).append(folder)
        return snapshot

    def _versions_near(self, lookup_df: DataFrame) -> DataFrame:
        """Read the row versions in the partitions and sort key ranges covered by ``lookup_df``."""
        partitioning = self.log.partitioning
        order = self.order
        if self.log.is_empty() or not (partitioning or order):
            return self._versions(self.live_folders())
        sort_key, bucket_width = (order.place, order.grain) if order else (lit(0), 1)
        buckets = lookup_df.groupBy(
            partitioning.value if partitioning else lit(""),
            floor(sort_key / bucket_width),
        )
        bounds = buckets.agg(F.min(sort_key), F.max(sort_key)).collect()
        versions_df = self._versions(
            self.live_folders(partition for partition, *_ in bounds)
        )
        if not order:
            return versions_df
        ranges = covering_ranges(
            [(low, high) for *_, low, high in bounds if low is not None], bucket_width
        )
        return versions_df.filter(
            in_any_range(ranges, col(KEY_LOCATION_COLUMN).between)
        )

    def _versions(self, partitions: Iterable[list[str]]) -> DataFrame:
        return self.log.scan(chain.from_iterable(partitions))

    def _current(self, partitions: list[list[str]]) -> DataFrame:
        compacted_df = self._present(
            self._versions(folders for folders in partitions if len(folders) == 1)
        )
        uncompacted = [folders for folders in partitions if len(folders) > 1]
        return (
            compacted_df.union(self._resolve(self._versions(uncompacted)))
            if uncompacted
            else compacted_df
        )

    def _resolve(self, versions_df: DataFrame) -> DataFrame:
        return self._present(self._newest_rows(versions_df))

    def _newest_rows(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(self.keys)
            .agg(self._newest(lit(True)).alias("newest"))
            .select(*self.keys, "newest.*")
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter(~col(DELETED_COLUMN)).select(*self.columns)

    def _values(self) -> Column:
        return struct(
            *[name for name in self.columns if name not in self.keys], DELETED_COLUMN
        )

    def _newest(self, condition: Column) -> Column:
        return max_by(
            self._values(), when(condition, struct(*self.version, COMMIT_COLUMN))
        )
