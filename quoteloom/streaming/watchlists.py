"""Maintain each subscriber's current watchlist from a stream of add and remove events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom import schemas
from quoteloom.analytics.watches import (
    WATCH_KEYS,
    decisive_events,
    valid_watch_events,
    open_watches_from_events,
)
from quoteloom.operators.scan import position, scan_in_time
from quoteloom.sources.keyed import KeyedTable, KeyOrder
from quoteloom.streaming.job import StreamJob

WATCHLISTS_SCHEMA = (
    "subscriber_id BIGINT, symbol STRING, watched_since TIMESTAMP, add_seq BIGINT"
)


class WatchEventState(KeyedTable):
    """Stores the latest remove event and all subsequent add events per subscriber and symbol.

    All of those adds are retained because a late-arriving remove can make any of them the start of the watch.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            schemas.WATCH_EVENTS,
            [*WATCH_KEYS, "seq"],
            order=KeyOrder.by_hash("subscriber_id"),
        )

    def record(self, events: DataFrame, label: str) -> DataFrame:
        """Merge events into the state, however late, and return the open watches for the affected keys."""
        stored_events = self.matching(events, on=WATCH_KEYS)
        self.replace(
            stored_events,
            decisive_events(events.unionByName(stored_events)).distinct(),
            label,
        )
        return open_watches_from_events(self.written(label))


class WatchlistJob(StreamJob):
    """Maintains the ``watchlists`` table from events that may arrive out of order."""

    def __init__(self, watch_events: DataFrame, folder: str):
        super().__init__(valid_watch_events(watch_events), folder)
        self.events = WatchEventState(self.spark, f"{folder}/decisive_events")
        self.watchlists = KeyedTable(
            self.spark,
            f"{folder}/watchlists",
            WATCHLISTS_SCHEMA,
            WATCH_KEYS,
            order=self.events.order,
        )

    def process(self, batch: DataFrame, label: str) -> None:
        self.watchlists.replace(
            self.watchlists.matching(batch), self.events.record(batch, label), label
        )

    def numbered(self) -> DataFrame:
        """Return the watchlists with ``list_no`` numbering each subscriber's symbols in the order they were added."""
        order_columns = ["watched_since", "add_seq"]
        ranked = scan_in_time(
            self.watchlists.read(), ["subscriber_id"], order_columns, list_no=position()
        )
        return ranked.select(*WATCH_KEYS, col("list_no").cast("int"), *order_columns)
