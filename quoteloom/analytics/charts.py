"""Build chart series from channel messages and watchlists."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    translate,
    trim,
)

from quoteloom.analytics.watches import (
    WATCH_KEYS,
    channel_demand,
    connected_subscribers,
    join_subscribers,
    watch_intervals,
)
from quoteloom.functions.summaries import extract_points
from quoteloom.functions.ticks import ARRIVAL_ORDER
from quoteloom.functions.times import time_label
from quoteloom.operators.groups import top_n
from quoteloom.operators.intervals import interval_statistics
from quoteloom.operators.joins import lookup_join
from quoteloom.sources.scratch import materialize

# Default number of points a chart retains per symbol.
SERIES_LENGTH = 100

SERIES = ("channel", "symbol")

# Schema of a stored series. Points include their arrival order so late data can be merged in the right position.
POINTS_TYPE = (
    "ARRAY<STRUCT<ingest_time: TIMESTAMP, seq: BIGINT, x: TIMESTAMP, y: DOUBLE>>"
)


def chart_points(messages: DataFrame) -> DataFrame:
    """Convert parseable messages to chart points with a time-of-day label."""
    return extract_points(messages).withColumn("time_label", time_label("x"))


def latest_series(points: DataFrame, max_points: int = SERIES_LENGTH) -> DataFrame:
    """Collect the latest ``max_points`` points per channel and symbol in arrival order, including duplicates."""
    latest = top_n(
        points,
        SERIES,
        [desc(name) for name in ARRIVAL_ORDER],
        max_points,
        "age",
        salt="seq",
    )
    return latest.groupBy(*SERIES).agg(
        sort_array(collect_list(struct(*ARRIVAL_ORDER, "x", "y"))).alias("points")
    )


def explode_series(series: DataFrame) -> DataFrame:
    """Explode series into one row per point with a 1-based ``point_no``. An empty series yields one row numbered 0."""
    exploded = series.select("*", posexplode_outer("points").alias("index", "point"))
    point_no = coalesce(col("index") + 1, lit(0)).alias("point_no")
    return exploded.select(*series.drop("points").columns, point_no, "point.*")


def chart_series(
    messages: DataFrame,
    subscribers: DataFrame,
    watch_events: DataFrame,
    max_points: int = SERIES_LENGTH,
) -> DataFrame:
    """Return an array of the latest points, possibly empty, for each channel and watched symbol."""
    watched = channel_demand(watch_events, subscribers)
    series = watched.join(
        latest_series(extract_points(messages), max_points), list(SERIES), "left"
    )
    points = coalesce(
        transform("points", lambda point: point.dropFields(*ARRIVAL_ORDER)), array()
    )
    return series.select(
        *SERIES, size(points).alias("point_count"), points.alias("points")
    )


def watched_points(
    messages: DataFrame, subscribers: DataFrame, watch_events: DataFrame
) -> DataFrame:
    """Return points watched by at least one connected subscriber on their channel, with the watcher count."""
    watched = materialize(
        channel_demand(watch_events, connected_subscribers(subscribers))
    )
    return (
        extract_points(messages)
        .join(watched, list(SERIES))
        .select("seq", *SERIES, "x", "y", "watcher_count")
    )


def watch_delivery_summary(
    messages: DataFrame, subscribers: DataFrame, watch_events: DataFrame
) -> DataFrame:
    """Summarize the points delivered to the subscriber during each watch interval."""
    watches = materialize(join_subscribers(watch_intervals(watch_events), subscribers))
    watch_stats = interval_statistics(
        materialize(extract_points(messages).drop("x")), watches, SERIES, "y"
    )
    stat_cols = [
        col(name).alias(f"{name}_y") for name in ("first", "last", "min", "max")
    ]
    return watch_stats.select(
        "add_seq", *WATCH_KEYS, col("count").alias("point_count"), *stat_cols
    )


def unmatched_watches(
    messages: DataFrame, subscribers: DataFrame, watch_events: DataFrame
) -> DataFrame:
    """Find watched symbols with no points on their channel, suggesting an alternative spelling that has data."""
    served = materialize(extract_points(messages).select(*SERIES).distinct())
    served_symbols = served.select("symbol", lit(True).alias("is_served")).distinct()
    suggestions = served.groupBy("channel", _normalized_symbol()).agg(
        F.min("symbol").alias("suggestion")
    )

    unmatched = channel_demand(watch_events, subscribers).join(
        served, list(SERIES), "left_anti"
    )
    unmatched = lookup_join(
        unmatched.select("*", _normalized_symbol()), served_symbols, ["symbol"], "left"
    )
    return lookup_join(unmatched, suggestions, ["channel", "folded"], "left").select(
        *SERIES,
        "watcher_count",
        col("is_served").isNotNull().alias("served_elsewhere"),
        "suggestion",
    )


def _normalized_symbol() -> Column:
    """Trim surrounding spaces from the symbol and uppercase its ASCII letters."""
    return translate(
        trim("symbol"), string.ascii_lowercase, string.ascii_uppercase
    ).alias("folded")
