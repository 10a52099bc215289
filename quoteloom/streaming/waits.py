"""Measure the latency between a subscriber adding a symbol and its first chart point."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from quoteloom.analytics.charts import SERIES
from quoteloom.analytics.watches import WATCH_KEYS, valid_watch_events
from quoteloom.functions.columns import floor_div
from quoteloom.functions.ranges import Range, covering_ranges, in_any_range
from quoteloom.functions.summaries import extract_points
from quoteloom.functions.ticks import ARRIVAL_ORDER
from quoteloom.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, seconds_between
from quoteloom.operators.joins import asof_join, lookup_join
from quoteloom.sources.keyed import KeyedTable
from quoteloom.sources.scratch import cached, materialize
from quoteloom.streaming.job import SideTable, StreamJob, resolve_side_table

POINTS_SCHEMA = "seq BIGINT, channel STRING, symbol STRING, ingest_time TIMESTAMP"
WAITS_SCHEMA = (
    "add_seq BIGINT, event_time TIMESTAMP, subscriber_id BIGINT, channel STRING, symbol STRING, "
    "point_seq BIGINT, wait_seconds DOUBLE"
)


class FirstPointJob(StreamJob):
    """Maintains ``waits``, matching each add event to the next point within ``timeout_seconds``.

    Either stream may lag the other indefinitely, which a watermarked join cannot handle. Points are stored
    in ``points`` instead, and each batch matches its own add events plus any stored ones its points could affect.
    """

    def __init__(
        self,
        watch_events: DataFrame,
        messages: DataFrame,
        subscribers: SideTable,
        folder: str,
        timeout_seconds: int = MINUTE,
    ):
        add_events = valid_watch_events(watch_events).filter(
            col("watch_action") == "add"
        )
        add_events = add_events.select(
            col("seq").alias("add_seq"), "event_time", *WATCH_KEYS
        )
        super().__init__(
            add_events.unionByName(
                extract_points(messages).drop("x", "y"), allowMissingColumns=True
            ),
            folder,
        )
        self.subscribers = subscribers
        self.patience_seconds = timeout_seconds
        self.points = KeyedTable.in_time(
            self.spark, f"{folder}/points", POINTS_SCHEMA, ARRIVAL_ORDER, "ingest_time"
        )
        self.waits = KeyedTable.in_time(
            self.spark,
            f"{folder}/waits",
            WAITS_SCHEMA,
            ["add_seq", "event_time"],
            "event_time",
        )

    def process(self, batch: DataFrame, label: str) -> None:
        is_add = col("add_seq").isNotNull()
        with cached(batch):
            new_points = batch.filter(~is_add)
            self.points.upsert(new_points, label)
            subscriber_channels = resolve_side_table(self.subscribers).select(
                "subscriber_id", "channel"
            )
            add_events = (
                batch.filter(is_add)
                .select("add_seq", "event_time", *WATCH_KEYS)
                .join(subscriber_channels, "subscriber_id")
            )
            if not self.waits.log.is_empty():
                add_events = add_events.unionByName(
                    self._adds_answered_by(new_points).select(add_events.columns)
                )
            add_events = materialize(add_events.distinct())
        self.waits.upsert(self._match(add_events), label)

    def _adds_answered_by(self, points: DataFrame) -> DataFrame:
        """Return the stored add events whose first point could be in ``points``."""
        span = TimeSpan.of(points, "ingest_time", before=self.patience_seconds)
        add_events = self.waits.read(span.hours).filter(span.holds("event_time"))
        return lookup_join(
            add_events, points.select(*SERIES).distinct(), SERIES, "left_semi"
        )

    def _match(self, add_events: DataFrame) -> DataFrame:
        span = TimeSpan.of(add_events, "event_time", after=self.patience_seconds)
        points = self.points.read(span.hours).filter(span.holds("ingest_time"))
        matched = asof_join(
            add_events,
            points,
            SERIES,
            "event_time",
            forward=True,
            point_seq="seq",
            point_time="ingest_time",
        )
        wait_seconds = seconds_between("event_time", "point_time")
        within_timeout = wait_seconds <= self.patience_seconds
        return matched.withColumns(
            {
                "point_seq": when(within_timeout, col("point_seq")),
                "wait_seconds": when(within_timeout, wait_seconds),
            }
        )


@dataclass(frozen=True)
class TimeSpan:
    """The epoch hours and microsecond ranges covered by a DataFrame, used to prune reads."""

    hours: list[int]
    ranges: list[Range]

    @classmethod
    def of(
        cls, df: DataFrame, time_column: str, before: int = 0, after: int = 0
    ) -> "TimeSpan":
        """Compute the span of ``time_column``, padding each timestamp by ``before`` and ``after`` seconds."""
        start_micros = unix_micros(time_column) - before * MICROS_PER_SECOND
        end_micros = unix_micros(time_column) + after * MICROS_PER_SECOND
        hours = sequence(
            *(
                floor_div(bound, HOUR * MICROS_PER_SECOND)
                for bound in (start_micros, end_micros)
            )
        )
        hourly_bounds = (
            df.select(time_column, explode(hours).alias("hour"))
            .groupBy("hour")
            .agg(F.min(start_micros), F.max(end_micros))
            .collect()
        )
        ranges = covering_ranges(
            [(lower, upper) for _, lower, upper in hourly_bounds],
            MINUTE * MICROS_PER_SECOND,
        )
        return cls([row.hour for row in hourly_bounds], ranges)

    def holds(self, time_column: str) -> Column:
        return in_any_range(
            self.ranges,
            lambda *bounds: col(time_column).between(
                *[timestamp_micros(lit(bound)) for bound in bounds]
            ),
        )
