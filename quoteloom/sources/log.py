"""An append-only Parquet table with exactly-once writes, deduplicated by label."""

import re
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quoteloom.functions.times import HOUR, time_slot, utc_date
from quoteloom.session import configure
from quoteloom.sources import files
from quoteloom.sources.tables import empty_table, stream_parquet

COMMIT_COLUMN = "commit_id"

# Parquet skips individual pages using their statistics, so a page is the minimum a lookup reads from a sorted file.
PAGE_ROWS = 2_000


@dataclass(frozen=True, eq=False)
class Partitioning:
    """Partitions a table by a derived column.

    With ``cluster_by``, each file holds one sorted range of those columns, so filters on them
    can skip most files using min/max statistics.
    """

    name: str
    data_type: str
    value: Column
    cluster_by: Sequence[str] = ()

    @classmethod
    def by_date(
        cls, name: str, time_col: str, cluster_by: Sequence[str] = ()
    ) -> "Partitioning":
        return cls(name, "DATE", utc_date(time_col), cluster_by)

    @classmethod
    def by_hour(cls, time_col: str) -> "Partitioning":
        return cls("epoch_hour", "BIGINT", time_slot(time_col, HOUR))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to produce few, evenly sized files, splitting large partitions across tasks."""
        df = df.withColumn(self.name, self.value)
        if not self.cluster_by:
            return df.hint("rebalance", self.name)
        sort_cols = [self.name, *self.cluster_by]
        return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def label_of(commit: str) -> str:
    return commit.partition("_")[2]


class CommitLog:
    """Append-only log stored in ``commit_id=<number>_<label>`` folders, readable by any Parquet reader.

    Each write is staged in a hidden folder, moved into place, and committed by a completion marker.
    Retrying a committed label is a no-op. On file systems without atomic renames, such as object
    stores, the next write first completes any interrupted move. Concurrent writers are not
    supported. Data is never overwritten or deleted.

    The log folder is listed once. Later refreshes only check for the next commit's marker.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partitioning: Partitioning | None = None,
    ):
        self.spark = configure(spark)
        self.path = path
        self.schema = schema
        self.partitioning = partitioning
        self._fields = StructType.fromDDL(schema)
        self._next_number = 0
        self._commits: list[str] = []
        self._by_label: dict[str, str] = {}
        self._refreshing = threading.Lock()

    @property
    def columns(self) -> list[str]:
        return self._fields.fieldNames()

    @property
    def folder_schema(self) -> str:
        """DDL schema of the partition columns encoded in folder names."""
        partition_ddl = (
            f", {self.partitioning.name} {self.partitioning.data_type}"
            if self.partitioning
            else ""
        )
        return f"{COMMIT_COLUMN} STRING{partition_ddl}"

    def commits(self, start: int = 0) -> list[str]:
        """Return commit IDs from index ``start`` onward, oldest first. A negative index counts from the end."""
        self._refresh()
        return self._commits[start:]

    def is_empty(self) -> bool:
        return not self.commits(-1)

    def find(self, label: str) -> str | None:
        """Return the ID of the commit with this label, or ``None`` if it does not exist."""
        self._refresh()
        return self._by_label.get(label)

    def is_done(self, label: str) -> bool:
        """Recover any interrupted commit, then check whether ``label`` is committed. For use by the writer only."""
        self.recover()
        return self.find(label) is not None

    def folder(self, commit: str) -> str:
        return f"{self.path}/{COMMIT_COLUMN}={commit}"

    def partitions(self, commit: str) -> dict[str, str]:
        """Map each partition value in a commit to its folder."""
        folder = self.folder(commit)
        if not self.partitioning:
            return {"": folder}
        names = files.list_names(self.spark, folder, f"{self.partitioning.name}=")
        return {name.partition("=")[2]: f"{folder}/{name}" for name in names}

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df`` as one commit, unless a commit with this label exists."""
        self.commit(label, lambda folder: self.write(self.arrange(df), folder))

    def mark(self, label: str) -> None:
        """Create an empty commit to record that a step was reached."""
        self.commit(
            label, lambda folder: files.write_text(self.spark, f"{folder}/_SUCCESS", "")
        )

    def commit(self, label: str, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a new staging folder and commit its output, unless this label is committed."""
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        if self.is_done(label):
            return
        attempt_id = f"{uuid.uuid4().hex}_{label}"
        write_fn(f"{self.path}/_staging/{attempt_id}")
        files.make_folder(self.spark, f"{self._markers()}/ready={attempt_id}")
        self._publish(attempt_id)

    def recover(self) -> None:
        """Complete any fully staged commit left by a failed writer."""
        self._refresh()
        for marker in files.list_names(self.spark, self._markers(), "ready="):
            self._publish(marker.partition("=")[2])

    def arrange(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to the table schema and repartition it for writing if the table is partitioned."""
        df = df.select([col(field.name).cast(field.dataType) for field in self._fields])
        return self.partitioning.arrange(df) if self.partitioning else df

    def write(self, partitioned_df: DataFrame, folder: str) -> None:
        writer = partitioned_df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
        (
            writer.partitionBy(self.partitioning.name) if self.partitioning else writer
        ).parquet(folder)

    def read(self, label: str | None = None) -> DataFrame:
        """Read all rows, or only those in the commit with ``label``."""
        commits = self.commits() if label is None else filter(None, [self.find(label)])
        return self.scan(map(self.folder, commits)).select(*self.columns)

    def scan(self, folders: Iterable[str]) -> DataFrame:
        """Read the given log folders, including the partition columns in :attr:`folder_schema`."""
        schema = f"{self.schema}, {self.folder_schema}"
        if folders := list(folders):
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*folders)
            )
        return empty_table(self.spark, schema)

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the log, starting from its first commit."""
        files.make_folder(self.spark, self.path)
        return stream_parquet(self.spark, self.path, self.schema, files_per_batch)

    def _markers(self) -> str:
        """Return the folder containing the next commit's status markers."""
        return f"{self.path}/_commits/{self._next_number:010d}"

    def _next_commit(self, label: str) -> str:
        return f"{self._next_number:010d}_{label}"

    def _publish(self, attempt_id: str) -> None:
        label = label_of(attempt_id)
        files.publish_folder(
            self.spark,
            f"{self.path}/_staging/{attempt_id}",
            self.folder(self._next_commit(label)),
        )
        files.make_folder(self.spark, f"{self._markers()}/done={label}")

    def _refresh(self) -> None:
        with self._refreshing:
            if not self._commits:
                commits = [
                    name.partition("=")[2]
                    for name in files.list_names(
                        self.spark, self.path, f"{COMMIT_COLUMN}="
                    )
                ]
                self._next_number = int(commits[-1].partition("_")[0]) if commits else 0
                # Commits are sequential, so all but the last are known to be complete.
                for commit in commits[:-1]:
                    self._note(commit)
            while done_markers := files.list_names(
                self.spark, self._markers(), "done="
            ):
                self._note(self._next_commit(done_markers[0].partition("=")[2]))
                self._next_number += 1

    def _note(self, commit: str) -> None:
        self._commits.append(commit)
        self._by_label[label_of(commit)] = commit
