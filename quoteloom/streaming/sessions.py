"""Sessionize ticks into periods of continuous polling, separated by feed outages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from quoteloom.functions.ranges import covering_ranges, in_any_range
from quoteloom.functions.ticks import valid_ticks
from quoteloom.functions.times import DAY, HOUR, seconds_between, time_slot
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.scan import last_non_null, max_before, scan
from quoteloom.sources.keyed import KeyedTable, KeyOrder
from quoteloom.sources.scratch import materialize
from quoteloom.streaming.job import StreamJob

SESSIONS_SCHEMA = (
    "symbol STRING, session_start TIMESTAMP, session_end TIMESTAMP, tick_count BIGINT, "
    "min_trade TIMESTAMP, max_trade TIMESTAMP"
)


class FeedSessionJob(StreamJob):
    """Maintains ``sessions`` per symbol, starting a new session after a gap longer than ``gap_seconds``.

    Unlike a watermarked session window, this job never drops late ticks, and a late tick may merge two
    stored sessions. Sessions are ordered by end time, so a batch can skip those that ended long ago.
    """

    def __init__(self, ticks: DataFrame, folder: str, gap_seconds: int = 30):
        super().__init__(
            valid_ticks(ticks).select("symbol", "ingest_time", "trade_time"), folder
        )
        self.gap_seconds = gap_seconds
        key_columns = ["symbol", "session_start", "session_end"]
        key_order = KeyOrder.by_time("session_end")
        self.sessions = KeyedTable(
            self.spark,
            f"{folder}/sessions",
            SESSIONS_SCHEMA,
            key_columns,
            order=key_order,
        )

    def process(self, batch: DataFrame, label: str) -> None:
        tick_sessions = batch.select(
            "symbol", "ingest_time", "ingest_time", lit(1), "trade_time", "trade_time"
        )
        # Pre-aggregate into buckets of gap_seconds: ticks in the same bucket always share a session.
        partial_sessions = materialize(
            _merge(
                tick_sessions.toDF(*self.sessions.columns),
                time_slot("session_start", self.gap_seconds),
            )
        )

        stored_sessions = lookup_join(
            self._stored_near(partial_sessions),
            partial_sessions.select("symbol").distinct(),
            ["symbol"],
            "left_semi",
        )
        self.sessions.replace(
            stored_sessions,
            self._join_up(partial_sessions.unionByName(stored_sessions)),
            label,
        )

    def report(self) -> DataFrame:
        """Return the sessions, flagged as ``frozen`` if the feed only repeated a single trade."""
        is_frozen = (col("tick_count") > 1) & (col("min_trade") == col("max_trade"))
        return (
            self.sessions.read()
            .withColumn("frozen", is_frozen)
            .drop("min_trade", "max_trade")
        )

    def _stored_near(self, partial_sessions: DataFrame) -> DataFrame:
        """Return stored sessions within ``gap_seconds`` of the time ranges covered by ``partial_sessions``."""
        if self.sessions.log.is_empty():
            return self.sessions.read()
        start = col("session_start")
        end = col("session_end")
        margin_seconds = self.gap_seconds + 1
        hourly_bounds = partial_sessions.groupBy(time_slot(start, HOUR)).agg(
            unix_seconds(F.min(start)), unix_seconds(F.max(end))
        )
        ranges = covering_ranges(
            (lower - margin_seconds, upper + margin_seconds)
            for _, lower, upper in hourly_bounds.collect()
        )

        def overlaps(lower: int, upper: int) -> Column:
            return (end >= timestamp_seconds(lit(lower))) & (
                start <= timestamp_seconds(lit(upper))
            )

        return self.sessions.read().filter(in_any_range(ranges, overlaps))

    def _join_up(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge each symbol's partial sessions that overlap or are at most ``gap_seconds`` apart."""
        start = col("session_start")
        day_bucket = time_slot(start, DAY)
        scanned = scan(
            partial_sessions,
            ["symbol"],
            [start],
            day_bucket,
            reach=max_before("session_end"),
        )
        continues_session = coalesce(
            seconds_between("reach", start) <= self.gap_seconds, lit(False)
        )
        scanned = materialize(scanned.withColumn("continues", continues_session))
        merged_start = last_non_null(when(~col("continues"), start))
        return _merge(
            scan(
                scanned,
                ["symbol"],
                [start, "continues"],
                day_bucket,
                opening=merged_start,
            ),
            col("opening"),
        )


def _merge(partial_sessions: DataFrame, group_key: Column) -> DataFrame:
    agg_funcs = {
        "session_start": F.min,
        "session_end": F.max,
        "tick_count": F.sum,
        "min_trade": F.min,
        "max_trade": F.max,
    }
    merged = partial_sessions.groupBy("symbol", group_key).agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )
    return merged.select("symbol", *agg_funcs)
