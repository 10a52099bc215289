"""Incremental updates of each chart series' latest points from a stream of channel messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    flatten,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from quoteloom import schemas
from quoteloom.analytics.charts import POINTS_TYPE, SERIES, SERIES_LENGTH, latest_series
from quoteloom.functions.columns import last_items
from quoteloom.functions.summaries import decode_points, filter_readable_points
from quoteloom.sources.keyed import KeyedTable, KeyOrder
from quoteloom.sources.log import CommitLog
from quoteloom.sources.scratch import cached
from quoteloom.streaming.job import StreamJob

CHANNEL_SERIES_SCHEMA = (
    f"channel STRING, symbol STRING, points {POINTS_TYPE}, seen_count BIGINT"
)


class SeriesTable(KeyedTable):
    """Stores the latest ``length`` points per channel and symbol, with the total point count in ``seen_count``.

    With ``corrections``, a point replaces any earlier point with the same timestamp instead of being
    appended. This is how the summary job revises a window.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        length: int = SERIES_LENGTH,
        corrections: bool = False,
    ):
        super().__init__(
            spark, path, CHANNEL_SERIES_SCHEMA, SERIES, order=KeyOrder.by_hash(*SERIES)
        )
        self.length = length
        self.corrections = corrections

    def add_points(self, points: DataFrame, label: str) -> None:
        """Merge new points into their series, trimming them to ``length`` first to bound the group size."""
        counts = points.groupBy(*SERIES).agg(count("*").alias("seen_count"))
        latest = latest_series(
            deduplicate_points(points) if self.corrections else points, self.length
        )
        self.fold(latest.join(counts, list(SERIES)), self._combine, label)

    def _combine(self, series: DataFrame) -> DataFrame:
        merged = series.groupBy(*SERIES).agg(
            sort_array(flatten(collect_list("points"))).alias("points"),
            F.sum("seen_count").alias("seen_count"),
        )
        points = (
            deduplicate_sorted_array(col("points"), "ingest_time")
            if self.corrections
            else col("points")
        )
        return merged.withColumn("points", last_items(points, self.length))


class SeriesJob(StreamJob):
    """Maintains ``series``, a :class:`SeriesTable` whose size is independent of the number of subscribers.

    Unparseable messages go to the ``unreadable`` table. By default, ``corrections`` is enabled
    if the messages have a ``msg_key`` column, as relayed summaries do.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: str,
        length: int = SERIES_LENGTH,
        corrections: bool | None = None,
    ):
        super().__init__(decode_channel_messages(messages), folder)
        self.unreadable = CommitLog(
            self.spark, f"{folder}/unreadable", schemas.CHANNEL_MESSAGES
        )
        self.series = SeriesTable(
            self.spark,
            f"{folder}/series",
            length,
            should_apply_corrections(messages, corrections),
        )

    def process(self, batch: DataFrame, label: str) -> None:
        with cached(batch):
            self.unreadable.append(batch.filter(~col("readable")), label)
            self.series.add_points(filter_readable_points(batch), label)


def decode_channel_messages(messages: DataFrame) -> DataFrame:
    """Decode channel messages into points, keeping the raw text only for unparseable messages."""
    return decode_points(messages.drop("msg_key")).withColumn(
        "message", when(~col("readable"), col("message"))
    )


def should_apply_corrections(messages: DataFrame, override: bool | None) -> bool:
    return "msg_key" in messages.columns if override is None else override


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Keep the most recently published point for each series and timestamp."""
    latest = points.groupBy(*SERIES, "ingest_time").agg(
        F.max(struct("seq", "x", "y")).alias("last")
    )
    return latest.select(*SERIES, "ingest_time", "last.*")


def deduplicate_sorted_array(points: Column, field: str) -> Column:
    """Deduplicate a sorted array of points by ``field``, keeping the last of any consecutive duplicates."""
    next_points = F.slice(points, 2, size(points))
    return array_compact(
        zip_with(
            points,
            next_points,
            lambda point, next_point: when(
                ~point[field].eqNullSafe(next_point[field]), point
            ),
        )
    )
