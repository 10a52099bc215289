"""Queries on watchlists and chart points."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import charts, watches
from quoteloom.functions.summaries import extract_points
from quoteloom.maintenance.series import delete_unwatched
from quoteloom.plans import sql
from quoteloom.sources.scratch import cached, new_scratch_path
from quoteloom.sources.tables import read_table
from quoteloom.streaming.series import SeriesTable


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode channel messages into chart points with time-of-day labels."""
    return charts.chart_points(read_table(spark, data_dir, "channel_messages"))


CHART_POINTS_SQL = f"SELECT *, strftime(x, '%H:%M:%S') AS time_label FROM {sql.POINTS}"


def watch_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build watch intervals per subscriber and symbol from add and remove events."""
    return watches.watch_intervals(read_table(spark, data_dir, "watch_events"))


WATCH_INTERVALS_SQL = f"SELECT * FROM {sql.WATCHES}"


def watched_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to points whose symbol is watched by a connected subscriber on the same channel."""
    return charts.watched_points(*_read_serving_tables(spark, data_dir))


WATCHED_POINTS_SQL = f"""
    WITH watched AS (
        SELECT channel, symbol, count(*) AS watcher_count
        FROM {sql.OPEN_WATCHES} JOIN subscribers USING (subscriber_id) WHERE disconnected_at IS NULL GROUP BY ALL
    )
    SELECT seq, channel, symbol, x, y, watcher_count FROM {sql.POINTS} JOIN watched USING (channel, symbol)
"""


def unwatch_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all series, delete those that no connected subscriber watches, and return the deleted series."""
    messages, subscribers, watch_events = _read_serving_tables(spark, data_dir)
    table = SeriesTable(spark, new_scratch_path(spark, "series"))
    with cached(extract_points(messages)) as points:
        table.add_points(points, "points")
    return delete_unwatched(table, subscribers, watch_events, "unwatch")


UNWATCH_SERIES_SQL = f"""
    WITH watched AS (
        SELECT channel, symbol FROM {sql.OPEN_WATCHES} JOIN subscribers USING (subscriber_id)
        WHERE disconnected_at IS NULL
    )
    SELECT channel, symbol, count(*)::INT AS point_count, arg_max(seq, (ingest_time, seq)) AS newest_seq,
        max(ingest_time) AS newest_time
    FROM {sql.LATEST_POINTS} ANTI JOIN watched USING (channel, symbol) GROUP BY ALL
"""


def visible_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the points delivered to the subscriber during each watch interval, past or active."""
    return charts.watch_delivery_summary(*_read_serving_tables(spark, data_dir))


VISIBLE_POINTS_SQL = f"""
    SELECT add_seq, subscriber_id, w.symbol, count(y) AS point_count, arg_min(y, (ingest_time, seq)) AS first_y,
        arg_max(y, (ingest_time, seq)) AS last_y, min(y) AS min_y, max(y) AS max_y
    FROM {sql.WATCHES} w JOIN subscribers s USING (subscriber_id)
    LEFT JOIN {sql.POINTS} p ON p.channel = s.channel AND p.symbol = w.symbol
        AND ingest_time >= greatest(watched_since, connected_at)
        AND ingest_time < coalesce(least(watched_until, disconnected_at), 'infinity')
    GROUP BY ALL
"""


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the latest 100 points into an array for each channel and watched symbol."""
    return charts.chart_series(*_read_serving_tables(spark, data_dir))


CHART_SERIES_SQL = f"""
    WITH watched AS (
        SELECT DISTINCT channel, symbol FROM {sql.OPEN_WATCHES} JOIN subscribers USING (subscriber_id)
        WHERE channel IS NOT NULL
    )
    SELECT channel, symbol, count(seq)::INT AS point_count,
        coalesce(list(struct_pack(x, y) ORDER BY ingest_time, seq) FILTER (seq IS NOT NULL), []) AS points
    FROM watched LEFT JOIN {sql.LATEST_POINTS} USING (channel, symbol) GROUP BY ALL
"""


def unserved_watches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find watched symbols with no points on their channel, and suggest a match ignoring case and padding."""
    return charts.unmatched_watches(*_read_serving_tables(spark, data_dir))


UNSERVED_WATCHES_SQL = f"""
    WITH served AS (SELECT DISTINCT channel, symbol FROM {sql.POINTS}),
    unserved AS (
        SELECT channel, symbol, count(*) AS watcher_count
        FROM {sql.OPEN_WATCHES} JOIN subscribers USING (subscriber_id) ANTI JOIN served USING (channel, symbol)
        WHERE channel IS NOT NULL GROUP BY ALL
    )
    SELECT *, symbol IN (SELECT symbol FROM served) AS served_elsewhere, (
        SELECT min(s.symbol) FROM served s WHERE s.channel = u.channel
            AND translate(trim(s.symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                = translate(trim(u.symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    ) AS suggestion
    FROM unserved u
"""


def symbol_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure demand for each symbol by distinct subscribers and peak concurrent watchers."""
    events = read_table(spark, data_dir, "watch_events")
    subscribers = read_table(spark, data_dir, "subscribers")
    return watches.symbol_audience(events, subscribers)


SYMBOL_AUDIENCE_SQL = f"""
    WITH spans AS (
        SELECT symbol, subscriber_id, watched_since, coalesce(least(watched_until, disconnected_at), 'infinity') AS stop
        FROM {sql.WATCHES} LEFT JOIN subscribers USING (subscriber_id)
    ),
    levels AS (
        SELECT symbol, instant, count(*) AS watchers
        FROM (SELECT DISTINCT symbol, watched_since AS instant FROM spans) JOIN spans USING (symbol)
        WHERE instant >= watched_since AND instant < stop GROUP BY ALL
    ),
    peaks AS (SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY watchers DESC, instant) = 1)
    SELECT symbol, count(*) AS watch_count, count(DISTINCT subscriber_id) AS subscriber_count,
        count(*) FILTER (isinf(stop)) AS current_watchers, coalesce(watchers, 0) AS peak_watchers, instant AS peak_time
    FROM spans LEFT JOIN peaks USING (symbol) GROUP BY ALL
"""


def watch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the symbol's price change over each watch interval."""
    return watches.watch_performance(
        read_table(spark, data_dir, "watch_events"),
        read_table(spark, data_dir, "ticks"),
    )


WATCH_PERFORMANCE_SQL = f"""
    WITH prices AS (
        SELECT symbol, ingest_time, arg_max(price, seq) AS price FROM {sql.VALID_TICKS} WHERE price > 0 GROUP BY ALL
    )
    SELECT add_seq, subscriber_id, w.symbol, opening.price AS start_price, closing.price AS end_price,
        closing.price / opening.price AS price_ratio
    FROM {sql.WATCHES} w
    ASOF LEFT JOIN prices opening ON w.symbol = opening.symbol AND watched_since >= opening.ingest_time
    ASOF LEFT JOIN prices closing
        ON w.symbol = closing.symbol AND coalesce(watched_until, '9999-12-31') >= closing.ingest_time
"""


def _read_serving_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("channel_messages", "subscribers", "watch_events")
    ]
