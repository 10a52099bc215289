"""Base classes for streaming jobs, providing checkpointing, triggers and replayable micro-batches."""

import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions.quotes import (
    accepted_quotes,
    decode_quotes,
    rejected_messages,
    drop_accepted_payloads,
)
from quoteloom.session import configure
from quoteloom.sources.log import CommitLog
from quoteloom.sources.scratch import cached, scratch_scope
from quoteloom.sources.tables import empty_table
from quoteloom.sources.topics import open_quarantine_log

# How long a running job waits for more input before it is flushed.
IDLE_SECONDS = 15

# A job's lookup table. A callable is re-evaluated for each batch, so the table can change between batches.
SideTable = DataFrame | Callable[[], DataFrame]


def resolve_side_table(table: SideTable) -> DataFrame:
    return table if isinstance(table, DataFrame) else table()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in ``folder``.

    After a failure, Spark replays the unfinished batch with the same rows and therefore the same
    label. Tables skip labels that are already committed, so each batch is applied exactly once.
    """

    def __init__(self, stream: DataFrame, folder: str):
        self.spark = configure(stream.sparkSession)
        self.stream = stream
        self.folder = folder
        self._writing = threading.Lock()
        self._last_batch = time.monotonic()

    @abstractmethod
    def process(self, batch: DataFrame, label: str) -> None:
        """Process one micro-batch, committing every write under ``label``."""

    def flush(self) -> None:
        """Emit any output buffered while waiting for more input. This is a no-op for most jobs."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 seconds"``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).foreachBatch(self._on_batch).start()

    def run(self, every: str | None = None) -> None:
        """Start the job and block until it terminates, flushing when it has caught up or is idle."""
        query = self.start(every)
        try:
            while not query.awaitTermination(1):
                if every:
                    self.flush_if_idle()
        finally:
            query.stop()
        if every is None:
            self.flush_if_idle(0)

    def flush_if_idle(self, seconds: float = IDLE_SECONDS) -> None:
        """Flush the job if no batch has run for ``seconds``. Safe to call while the job is running."""
        with self._writing, scratch_scope():
            if time.monotonic() - self._last_batch >= seconds:
                self.flush()

    def catch_up(self) -> Self:
        """Process all input that has arrived since the last run, then stop."""
        self.run()
        return self

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint does not reuse old labels.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with self._writing, scratch_scope():
            self.process(batch, f"{query_id}.{batch_id}")
            self._last_batch = time.monotonic()


class QuoteConsumer(StreamJob):
    """Base class for jobs that consume raw quote messages. Invalid messages go to the ``quarantine`` table."""

    def __init__(self, messages: DataFrame, folder: str):
        super().__init__(drop_accepted_payloads(decode_quotes(messages)), folder)
        self.quarantine = open_quarantine_log(self.spark, f"{folder}/quarantine")

    @abstractmethod
    def process_quotes(self, quotes: DataFrame, label: str) -> None:
        """Process the valid quotes of one micro-batch."""

    def process(self, batch: DataFrame, label: str) -> None:
        with cached(batch):
            self.quarantine.append(rejected_messages(batch), label)
            self.process_quotes(accepted_quotes(batch), label)


class PerBatchJob(StreamJob):
    """Applies a transformation to each micro-batch and appends the output to the ``results`` table."""

    def __init__(
        self, stream: DataFrame, function: Callable[[DataFrame], DataFrame], folder: str
    ):
        super().__init__(stream, folder)
        self.function = function
        schema = function(
            empty_table(self.spark, stream.schema.toNullable().toDDL())
        ).schema
        self.results = CommitLog(
            self.spark, f"{folder}/results", schema.toNullable().toDDL()
        )

    def process(self, batch: DataFrame, label: str) -> None:
        self.results.append(self.function(batch), label)
