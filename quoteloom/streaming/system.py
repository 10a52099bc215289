"""Run the end-to-end streaming pipeline from raw quotes to charts."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce
from pyspark.sql.streaming import StreamingQuery

from quoteloom.analytics.charts import SERIES_LENGTH
from quoteloom.analytics.watches import open_watches
from quoteloom.functions.times import WINDOW_SECONDS
from quoteloom.sources.channels import ChannelLog
from quoteloom.sources.topics import SUMMARY_TOPIC, TopicFolder, Topics
from quoteloom.streaming.delivery import RelayJob, build_single_route
from quoteloom.streaming.job import StreamJob
from quoteloom.streaming.series import SeriesJob
from quoteloom.streaming.storage import StorageJob
from quoteloom.streaming.summary import SummaryJob

CHANNEL = "charts"


class QuoteSystem:
    """Orchestrates four streaming jobs, each with its own checkpoint under ``folder``.

    ::

        raw topic -+-> storage -> price table
                   +-> summary -> summary topic -> relay -> channel -> charting -> series table
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Topics,
        topic: str,
        namespace: str,
        table: str,
        folder: str,
        window_seconds: int = WINDOW_SECONDS,
        length: int = SERIES_LENGTH,
    ):
        summary_topics = TopicFolder(spark, f"{folder}/summary_topic")
        channels = ChannelLog(spark, f"{folder}/channels")
        route = build_single_route(spark, SUMMARY_TOPIC, CHANNEL)
        self.storage = StorageJob(source, topic, namespace, table, f"{folder}/storage")
        self.summary = SummaryJob(
            source,
            topic,
            summary_topics,
            SUMMARY_TOPIC,
            f"{folder}/summary",
            window_seconds,
        )
        self.relay = RelayJob(summary_topics, route, channels, f"{folder}/relay")
        self.charting = SeriesJob(
            channels.subscribe(CHANNEL), f"{folder}/charting", length
        )

    def running(self, every: str) -> AbstractContextManager[list[StreamingQuery]]:
        """Return a context manager that runs all jobs at the given trigger interval and stops them on exit."""
        return _run_jobs([self.storage, self.summary, self.relay, self.charting], every)

    def run(self, every: str | None = None) -> None:
        """Run until any job stops or fails, then stop the rest. With no trigger interval, only process the backlog."""
        if every is None:
            self.catch_up()
            return
        with self.running(every) as queries:
            while not any(query.awaitTermination(1) for query in queries):
                self.summary.flush_if_idle()

    def catch_up(self) -> Self:
        """Process all available quotes through every job, then stop."""
        with _run_jobs([self.storage], every=None) as (storage_query,):
            for job in (self.summary, self.relay, self.charting):
                job.catch_up()
            storage_query.awaitTermination()
        return self

    def charts(self, watch_events: DataFrame) -> DataFrame:
        """Return the ``points`` for each currently watched ``symbol``, or an empty array if it has none."""
        watched_symbols = open_watches(watch_events).select("symbol").distinct()
        series = watched_symbols.join(self.charting.series.read(), "symbol", "left")
        return series.select("symbol", coalesce("points", array()).alias("points"))


@contextmanager
def _run_jobs(
    jobs: list[StreamJob], every: str | None
) -> Iterator[list[StreamingQuery]]:
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(every))
            stack.callback(queries[-1].stop)
        yield queries
