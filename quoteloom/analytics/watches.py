"""Watch intervals and symbol demand metrics derived from subscribers' watchlist events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    stack,
    struct,
    timestamp_micros,
    when,
)

from quoteloom.functions.ticks import positive_ticks
from quoteloom.functions.times import END_OF_TIME
from quoteloom.operators.joins import asof_join, lookup_join
from quoteloom.operators.scan import last_non_null, running_sum, scan_in_time
from quoteloom.sources.scratch import materialize

WATCH_KEYS = ("subscriber_id", "symbol")
EVENT_ORDER = ("event_time", "seq")


def valid_watch_events(watch_events: DataFrame) -> DataFrame:
    """Return add and remove events with a non-null symbol. Any user input is accepted, even an empty string."""
    return watch_events.filter(
        col("symbol").isNotNull() & col("watch_action").isin("add", "remove")
    )


def watch_intervals(watch_events: DataFrame) -> DataFrame:
    """Return one row per watch, from an add to the next remove. ``watched_until`` is null for open watches."""
    return _select_watch_columns(
        pair_watch_events(watch_events), until=col("closing.event_time")
    )


def pair_watch_events(watch_events: DataFrame) -> DataFrame:
    """Return the time and ``seq`` of each watch's ``opening`` add and its ``closing`` remove, if any.

    Each add is matched with the next remove. Adds matched with the same remove are merged into a
    single watch that starts at the earliest add.
    """
    event = struct(*EVENT_ORDER)
    is_add = col("watch_action") == "add"
    closing = last_non_null(when(~is_add, event))
    matched = scan_in_time(
        valid_watch_events(watch_events),
        WATCH_KEYS,
        EVENT_ORDER,
        backwards=True,
        closing=closing,
    )
    return (
        matched.filter(is_add)
        .groupBy(*WATCH_KEYS, "closing")
        .agg(F.min(event).alias("opening"))
    )


def decisive_events(watch_events: DataFrame) -> DataFrame:
    """Return the events needed to rebuild the current watchlists.

    For each subscriber and symbol, events before the latest remove are dropped.
    """
    events = valid_watch_events(watch_events)
    order = struct(*EVENT_ORDER)
    removes = (
        events.filter(col("watch_action") == "remove")
        .groupBy(*WATCH_KEYS)
        .agg(F.max(order).alias("last_remove"))
    )
    is_current = col("last_remove").isNull() | (order >= col("last_remove"))
    return (
        lookup_join(events, removes, WATCH_KEYS, "left")
        .filter(is_current)
        .drop("last_remove")
    )


def open_watches_from_events(current_events: DataFrame) -> DataFrame:
    """Build the open rows of :func:`watch_intervals` from the output of :func:`decisive_events`."""
    adds = current_events.filter(col("watch_action") == "add")
    watches = adds.groupBy(*WATCH_KEYS).agg(
        F.min(struct(*EVENT_ORDER)).alias("opening")
    )
    return _select_watch_columns(watches, until=lit(None).cast("timestamp"))


def open_watches(watch_events: DataFrame) -> DataFrame:
    """Return each subscriber's current watchlist: the watches not yet closed by a remove event."""
    return open_watches_from_events(decisive_events(watch_events))


def join_subscribers(watches: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return watches with the subscriber's ``channel``, clipping ``start`` and ``end`` to the connection interval."""
    return watches.join(subscribers, "subscriber_id").select(
        "add_seq",
        *WATCH_KEYS,
        "channel",
        greatest("watched_since", "connected_at").alias("start"),
        least("watched_until", "disconnected_at").alias("end"),
    )


def channel_demand(watch_events: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Count the given subscribers with an open watch, as ``watcher_count`` per channel and symbol."""
    watches = open_watches(watch_events).join(
        subscribers.filter(col("channel").isNotNull()), "subscriber_id"
    )
    return watches.groupBy("channel", "symbol").agg(count("*").alias("watcher_count"))


def connected_subscribers(subscribers: DataFrame) -> DataFrame:
    """Return the subscribers that are still connected."""
    return subscribers.filter(col("disconnected_at").isNull())


def symbol_audience(watch_events: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Return the total, current and peak concurrent watcher counts per symbol."""
    start, end = col("watched_since"), col("end")
    watches = materialize(
        watch_intervals(watch_events)
        .join(subscribers, "subscriber_id", "left")
        .select(
            *WATCH_KEYS, start, least("watched_until", "disconnected_at").alias("end")
        )
    )
    totals = watches.groupBy("symbol").agg(
        count("*").alias("watch_count"),
        count_distinct("subscriber_id").alias("subscriber_count"),
        count_if(end.isNull()).alias("current_watchers"),
    )
    deltas = (
        watches.filter(end.isNull() | (end > start))
        .select(
            "symbol", stack(lit(2), start, lit(1), end, lit(-1)).alias("time", "change")
        )
        .filter(col("time").isNotNull())
        .groupBy("symbol", "time")
        .agg(F.sum("change").alias("change"))
    )
    running_counts = scan_in_time(
        deltas, ["symbol"], ["time"], watchers=running_sum("change")
    )
    peaks = running_counts.groupBy("symbol").agg(
        F.max("watchers").alias("peak_watchers"),
        min_by("time", struct(-col("watchers"), "time")).alias("peak_time"),
    )
    return totals.join(peaks, "symbol", "left").fillna({"peak_watchers": 0})


def watch_performance(watch_events: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return the prices as of each watch's start and end, and their ratio. Open watches use the latest price."""
    until = coalesce("watched_until", timestamp_micros(lit(END_OF_TIME)))
    endpoints = watch_intervals(watch_events).select(
        "add_seq",
        *WATCH_KEYS,
        posexplode(array("watched_since", until)).alias("is_end", "time"),
    )
    endpoint_prices = asof_join(
        materialize(endpoints),
        positive_ticks(ticks),
        ["symbol"],
        at="time",
        price="price",
    )
    watches = endpoint_prices.groupBy("add_seq", *WATCH_KEYS).agg(
        min_by("price", "is_end").alias("start_price"),
        max_by("price", "is_end").alias("end_price"),
    )
    return watches.withColumn("price_ratio", col("end_price") / col("start_price"))


def _select_watch_columns(watches: DataFrame, until: Column) -> DataFrame:
    return watches.select(
        col("opening.seq").alias("add_seq"),
        *WATCH_KEYS,
        col("opening.event_time").alias("watched_since"),
        until.alias("watched_until"),
    )
