"""Intermediate tables stored in the shared folder configured by ``spark.checkpoint.dir``.

Unlike cached blocks, these tables survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quoteloom.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quoteloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


class _TemporaryFolder:
    """A randomly named folder that is deleted on release or when the application exits."""

    def __init__(self, spark: SparkSession):
        self.path = new_scratch_path(spark, "intermediate")
        self._file_system, self._location = files.resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def release(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


# Temporary folders for each active scope, innermost first.
_scopes: ContextVar[tuple[list[_TemporaryFolder], ...]] = ContextVar(
    "scratch_scopes", default=()
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables written by :func:`materialize` inside the block."""
    folders: list[_TemporaryFolder] = []
    token = _scopes.set((folders, *_scopes.get()))
    try:
        yield
    finally:
        _scopes.reset(token)
        for folder in folders:
            folder.release()


def materialize(rows: DataFrame, outlive_scope: bool = False) -> DataFrame:
    """Eagerly write ``rows`` to a temporary Parquet table and read it back.

    This truncates lineage in loops, avoids recomputing an expensive step for each consumer, and gives
    the optimizer accurate size statistics for joins. With ``outlive_scope``, the table survives the
    innermost :func:`scratch_scope` and is cleaned up by the enclosing scope instead.
    """
    spark = rows.sparkSession
    folder = _TemporaryFolder(spark)
    if scopes := _scopes.get()[1 if outlive_scope else 0 :]:
        scopes[0].append(folder)
    table_path = f"{folder.path}/rows"
    rows.write.parquet(table_path)
    return spark.read.schema(rows.schema).parquet(table_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across writes and unpersist on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
