"""Jobs that maintain each subscriber's chart from streams of channel messages and watchlist events."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from quoteloom import schemas
from quoteloom.analytics.charts import POINTS_TYPE, SERIES, SERIES_LENGTH
from quoteloom.analytics.watches import (
    WATCH_KEYS,
    pair_watch_events,
    valid_watch_events,
)
from quoteloom.functions.columns import last_items, with_columns_once
from quoteloom.functions.summaries import filter_readable_points
from quoteloom.functions.ticks import ARRIVAL_ORDER
from quoteloom.functions.times import END_OF_TIME, HOUR, MICROS_PER_SECOND
from quoteloom.operators.intervals import (
    Events,
    PagedEvents,
    interval_heads,
    interval_tails,
    paginate_events,
)
from quoteloom.operators.scan import running_sum, scan_in_time
from quoteloom.sources.keyed import KeyedTable, KeyOrder
from quoteloom.sources.log import COMMIT_COLUMN, CommitLog
from quoteloom.sources.scratch import cached, materialize
from quoteloom.streaming.job import SideTable, StreamJob, resolve_side_table
from quoteloom.streaming.series import (
    decode_channel_messages,
    deduplicate_points,
    deduplicate_sorted_array,
    should_apply_corrections,
)
from quoteloom.streaming.watchlists import WatchEventState

POINTS_SCHEMA = "channel STRING, symbol STRING, ingest_time TIMESTAMP, seq BIGINT, x TIMESTAMP, y DOUBLE"
WATCH_SERIES_SCHEMA = (
    "subscriber_id BIGINT, symbol STRING, channel STRING, add_seq BIGINT, watched_since TIMESTAMP, "
    f"points {POINTS_TYPE}"
)
EDITS_SCHEMA = f"{schemas.WATCH_EVENTS}, dropped_points INT, series_count BIGINT, point_count BIGINT"


class WatchlistSeriesJob(StreamJob):
    """Maintains ``series``: for each open watch, the latest points its subscriber received since the add event.

    Both streams trigger batches, so an add writes an empty series and a remove deletes one immediately,
    even on an idle channel. Re-adding a symbol does not restore its old points. Either stream may lag:
    a late add is backfilled from the ``points`` table. A subscriber must exist in ``subscribers``
    before its events arrive, and must not change channels.

    A batch rewrites only the series affected by its events or points. Unparseable messages go to the
    ``unreadable`` table. See :class:`~quoteloom.streaming.series.SeriesJob` for ``corrections``.
    """

    def __init__(
        self,
        messages: DataFrame,
        subscribers: SideTable,
        watch_events: DataFrame,
        folder: str,
        length: int = SERIES_LENGTH,
        corrections: bool | None = None,
    ):
        combined = decode_channel_messages(messages).unionByName(
            valid_watch_events(watch_events), allowMissingColumns=True
        )
        super().__init__(combined, folder)
        self.subscribers = subscribers
        self.length = length
        self.corrections = should_apply_corrections(messages, corrections)
        self.unreadable = CommitLog(
            self.spark, f"{folder}/unreadable", schemas.CHANNEL_MESSAGES
        )
        self.events = WatchEventState(self.spark, f"{folder}/decisive_events")
        point_keys = [*SERIES, "ingest_time"] if self.corrections else ARRIVAL_ORDER
        self.points = KeyedTable.in_time(
            self.spark, f"{folder}/points", POINTS_SCHEMA, point_keys, "ingest_time"
        )
        self.series = KeyedTable(
            self.spark,
            f"{folder}/series",
            WATCH_SERIES_SCHEMA,
            WATCH_KEYS,
            order=KeyOrder.by_hash("channel"),
        )

    def process(self, batch: DataFrame, label: str) -> None:
        # The series table is written last, so a replayed batch that is already committed there can be skipped.
        if self.series.log.is_done(label):
            return
        with cached(batch):
            self.unreadable.append(batch.filter(~col("readable")), label)
            points = filter_readable_points(batch)
            self.points.upsert(
                deduplicate_points(points) if self.corrections else points, label
            )
            events = batch.filter(col("watch_action").isNotNull()).select(
                *self.events.columns
            )
            self.update_series(
                events,
                self.points.written(label),
                resolve_side_table(self.subscribers),
                label,
            )

    def update_series(
        self, events: DataFrame, points: DataFrame, subscribers: DataFrame, label: str
    ) -> None:
        """Apply the events and points of one micro-batch."""
        affected, removed = self._affected_series(events, points, subscribers, label)
        self._write_series(
            affected, removed, self._with_history(points, affected, label), label
        )

    def _affected_series(
        self, events: DataFrame, points: DataFrame, subscribers: DataFrame, label: str
    ) -> tuple[DataFrame, DataFrame]:
        """Record the events and return the series to create or update, and the series to delete."""
        channels = subscribers.select("subscriber_id", "channel")
        join_keys = [*WATCH_KEYS, "add_seq"]
        open_watches = (
            self.events.record(events, label)
            .drop("watched_until")
            .join(channels, "subscriber_id")
        )
        edited = self.series.matching(events.join(channels, "subscriber_id"))
        opened = open_watches.join(edited, join_keys, "left_anti")
        closed = edited.join(open_watches, join_keys, "left_anti")
        with_new_points = self.series.matching(points, on=SERIES).join(
            closed, list(WATCH_KEYS), "left_anti"
        )

        affected = with_new_points.unionByName(opened, allowMissingColumns=True).join(
            subscribers.drop("channel"), "subscriber_id"
        )
        interval_cols = {
            "start": greatest("watched_since", "connected_at"),
            "end": col("disconnected_at"),
        }
        return materialize(affected.withColumns(interval_cols)), edited.join(
            open_watches, list(WATCH_KEYS), "left_anti"
        )

    def _write_series(
        self,
        affected: DataFrame,
        removed: DataFrame,
        candidate_points: Events,
        label: str,
    ) -> None:
        with_tails = interval_tails(
            candidate_points, affected, SERIES, self.length, "arrived"
        )
        changed = with_tails.filter(_is_new_series() | (size("arrived") > 0))
        changed = with_columns_once(
            changed, merged=sort_array(concat("points", "arrived"))
        )
        merged = last_items(
            deduplicate_sorted_array(
                col("merged"), "ingest_time" if self.corrections else "seq"
            ),
            self.length,
        )
        self.series.apply(
            changed.withColumn("points", coalesce(merged, "arrived")), removed, label
        )

    def _with_history(
        self, points: DataFrame, affected: DataFrame, label: str
    ) -> DataFrame:
        """Return the batch's points plus the stored points since the start of its earliest new watch.

        Returns the same ``points`` object if the stored points make no difference, such as when no add is late.
        """
        opened = affected.filter(_is_new_series())
        (start_micros,) = opened.agg(
            coalesce(F.min(unix_micros("start")), lit(END_OF_TIME))
        ).first()
        hours = [
            hour
            for hour in self.points.partition_values()
            if int(hour) >= start_micros // (HOUR * MICROS_PER_SECOND)
        ]
        is_recent = col("ingest_time") >= timestamp_micros(lit(start_micros))
        if not self._history_differs(hours, is_recent, label):
            return points
        return (
            self.points.read(hours).filter(is_recent).union(points.filter(~is_recent))
        )

    def _history_differs(self, hours: list[str], is_recent: Column, label: str) -> bool:
        """Check whether these hourly partitions contain recent points from another batch or with duplicate keys."""
        commit = self.points.log.find(label)
        batch_folders = set(self.points.log.partitions(commit).values())
        history_folders = [
            folders
            for folders in self.points.live_folders(hours)
            if not batch_folders.issuperset(folders)
        ]
        versions = self.points.log.scan(chain.from_iterable(history_folders)).filter(
            is_recent
        )
        differs = bool_or(col(COMMIT_COLUMN) != commit) | (count("*") > 1)
        return (
            not versions.groupBy(self.points.keys)
            .agg(differs.alias("differs"))
            .filter("differs")
            .isEmpty()
        )


class ChartEditJob(WatchlistSeriesJob):
    """Also logs a chart's series and point counts to ``edits`` after each add or remove that changes it.

    Logged edits are never revised, so batches must follow time order across both streams, with equal
    timestamps in the same batch. An event is applied before messages with the same timestamp.
    """

    def __init__(
        self,
        messages: DataFrame,
        subscribers: SideTable,
        watch_events: DataFrame,
        folder: str,
        length: int = SERIES_LENGTH,
    ):
        super().__init__(
            messages, subscribers, watch_events, folder, length, corrections=False
        )
        self.edits = CommitLog(self.spark, f"{folder}/edits", EDITS_SCHEMA)

    def update_series(
        self, events: DataFrame, points: DataFrame, subscribers: DataFrame, label: str
    ) -> None:
        affected, removed = self._affected_series(events, points, subscribers, label)
        candidate_points = self._with_history(points, affected, label)
        # Write the edits first, because they are derived from the series state before this batch.
        if not self.edits.is_done(label):
            watches = self._watches(events, subscribers)
            interval_cols = [*SERIES, "start", "end"]
            paged = paginate_events(
                points,
                watches.select(interval_cols).union(affected.select(interval_cols)),
                SERIES,
                self.length,
            )
            self.edits.append(self._edits(watches, paged), label)
            if candidate_points is points:
                candidate_points = paged
        self._write_series(affected, removed, candidate_points, label)

    def _watches(self, events: DataFrame, subscribers: DataFrame) -> DataFrame:
        """Return all watches open during the batch for subscribers with events. ``held`` is the stored point count."""
        stored = self.series.matching(
            events.join(subscribers, "subscriber_id"), on=["subscriber_id"]
        )
        opening = struct(
            col("watched_since").alias("event_time"), col("add_seq").alias("seq")
        ).alias("opening")
        stored = materialize(
            stored.select(*WATCH_KEYS, opening, size("points").alias("held"))
        )
        earlier_adds = stored.select(
            *WATCH_KEYS, "opening.*", lit("add").alias("watch_action")
        )
        watches = pair_watch_events(events.unionByName(earlier_adds)).join(
            stored, [*WATCH_KEYS, "opening"], "left"
        )
        interval_cols = {
            "start": greatest("opening.event_time", "connected_at"),
            "end": least("closing.event_time", "disconnected_at"),
        }
        return materialize(
            watches.join(subscribers, "subscriber_id").withColumns(interval_cols)
        )

    def _edits(self, watches: DataFrame, points: PagedEvents) -> DataFrame:
        """Compute running chart totals per subscriber. The maximum series length bounds the number of deltas."""
        stored_count = coalesce("held", lit(0))
        with_heads = interval_heads(
            points.only("ingest_time"), watches, SERIES, self.length, "heads"
        )
        new_point_times = F.slice(
            "heads.ingest_time", 1, self.length - stored_count
        ).alias("gains")
        series_growth = with_heads.select(
            *WATCH_KEYS, "opening", "closing", "held", new_point_times
        )
        series_growth = materialize(
            series_growth.withColumn("length", stored_count + size("gains"))
        )

        # Emit a delta when a watch opens, when it closes and for each point that lengthens its series.
        delta_times = concat(array("opening.event_time", "closing.event_time"), "gains")
        exploded = series_growth.select(
            "*", posexplode(delta_times).alias("step", "event_time")
        )
        is_opening = col("step") == 0
        is_closing = col("step") == 1
        length = col("length")
        deltas = exploded.filter(~is_closing | col("closing").isNotNull()).select(
            "subscriber_id",
            when(is_opening | is_closing, col("symbol")).alias("symbol"),
            "event_time",
            when(is_opening, col("opening.seq"))
            .when(is_closing, col("closing.seq"))
            .alias("seq"),
            when(is_opening & col("held").isNull(), "add")
            .when(is_closing, "remove")
            .alias("watch_action"),
            when(is_opening, 0).when(is_closing, length).alias("dropped_points"),
            when(is_opening, 1).when(is_closing, -1).alias("series_change"),
            when(is_opening, stored_count)
            .when(is_closing, -length)
            .otherwise(1)
            .alias("point_change"),
        )

        order_cols = ["event_time", col("seq").isNull().cast("int"), "seq"]
        totals = {
            "series_count": running_sum("series_change"),
            "point_count": running_sum("point_change"),
        }
        return scan_in_time(deltas, ["subscriber_id"], order_cols, **totals).dropna(
            subset="watch_action"
        )


def _is_new_series() -> Column:
    """Return a predicate for series that were opened in this batch and are not stored yet."""
    return col("points").isNull()
