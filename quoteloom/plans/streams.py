"""Stateful streaming jobs, each run until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics.charts import explode_series
from quoteloom.analytics.summaries import summarize_batch
from quoteloom.plans import sql
from quoteloom.sources.replay import DailyReplay
from quoteloom.sources.scratch import new_scratch_path
from quoteloom.sources.tables import read_table, stream_table
from quoteloom.streaming.board import TickerBoardJob
from quoteloom.streaming.job import PerBatchJob
from quoteloom.streaming.moves import PriceAlertJob, PriceChangeJob
from quoteloom.streaming.series import SeriesJob
from quoteloom.streaming.sessions import FeedSessionJob
from quoteloom.streaming.waits import FirstPointJob
from quoteloom.streaming.watchlists import WatchlistJob
from quoteloom.streaming.windows import ClosedWindowJob, SlidingAverageJob


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each five-second window's final average once, using a ten-second watermark for late data."""
    job = ClosedWindowJob(
        stream_table(spark, data_dir, "ticks"),
        new_scratch_path(spark, "closed-windows"),
    )
    return job.catch_up().windows.read()


STREAM_CLOSED_WINDOWS_SQL = f"""
    SELECT * FROM {sql.WINDOW_AVERAGES}
    WHERE window_end + INTERVAL 10 SECOND <= (SELECT max(ingest_time) FROM {sql.VALID_TICKS})
"""


def stream_batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ticks as one micro-batch per day and write a summary of each batch exactly once."""
    scratch_dir = new_scratch_path(spark, "batch-summary")
    replay = DailyReplay(
        read_table(spark, data_dir, "ticks"), "ingest_time", f"{scratch_dir}/inbox"
    )
    job = PerBatchJob(replay.stream(), summarize_batch, scratch_dir)
    for _ in replay.release():
        job.catch_up()
    return job.results.read()


STREAM_BATCH_SUMMARY_SQL = f"""
    SELECT ingest_time::DATE AS batch_date, arg_min(symbol, seq) AS symbol, arg_min(trade_time, seq) AS last_trade_time,
        count(*) AS record_count, avg(price) AS average, min(price) AS min_price, max(price) AS max_price
    FROM {sql.VALID_TICKS} GROUP BY ALL
"""


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's average, low and high over a one-minute window that slides every five seconds."""
    job = SlidingAverageJob(
        stream_table(spark, data_dir, "ticks"),
        new_scratch_path(spark, "sliding-average"),
    )
    return job.catch_up().averages()


STREAM_SLIDING_AVERAGE_SQL = f"""
    SELECT symbol, {sql.WINDOW_END} + to_seconds(later) AS window_end, count(*) AS tick_count, avg(price) AS average,
        min(price) AS min_price, max(price) AS max_price
    FROM (SELECT *, unnest(range(0, 60, 5)) AS later FROM {sql.VALID_TICKS}) GROUP BY ALL
"""


def stream_series_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest 100 points per channel and symbol as messages arrive."""
    job = SeriesJob(
        stream_table(spark, data_dir, "channel_messages"),
        new_scratch_path(spark, "series"),
    )
    points = explode_series(job.catch_up().series.read())
    return points.select("channel", "symbol", "point_no", "seq", "x", "y", "seen_count")


STREAM_SERIES_STATE_SQL = f"""
    SELECT channel, symbol,
        (row_number() OVER (PARTITION BY channel, symbol ORDER BY ingest_time, seq))::INT AS point_no,
        seq, x, y, seen_count
    FROM {sql.LATEST_POINTS}
"""


def stream_watchlist_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each subscriber's current watchlist, in insertion order, from add and remove events."""
    job = WatchlistJob(
        stream_table(spark, data_dir, "watch_events"),
        new_scratch_path(spark, "watchlists"),
    )
    return job.catch_up().numbered()


STREAM_WATCHLIST_STATE_SQL = f"""
    SELECT subscriber_id, symbol,
        (row_number() OVER (PARTITION BY subscriber_id ORDER BY watched_since, add_seq))::INT AS list_no,
        watched_since, add_seq
    FROM {sql.OPEN_WATCHES}
"""


def stream_ticker_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live ticker board with each symbol's latest price and intraday low and high."""
    job = TickerBoardJob(
        stream_table(spark, data_dir, "ticks"), new_scratch_path(spark, "board")
    )
    return job.catch_up().quotes()


STREAM_TICKER_BOARD_SQL = f"""
    WITH last_day AS (
        SELECT * FROM {sql.VALID_TICKS} QUALIFY trade_time::DATE = max(trade_time::DATE) OVER (PARTITION BY symbol)
    )
    SELECT symbol, arg_max(price, (trade_time, ingest_time, seq)) AS last_price, max(trade_time) AS last_trade_time,
        min(price) AS day_low, max(price) AS day_high, count(*) AS day_tick_count
    FROM last_day GROUP BY ALL
"""


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed by dropping redelivered ticks and polls whose price is unchanged."""
    job = PriceChangeJob(
        stream_table(spark, data_dir, "ticks"), new_scratch_path(spark, "changes")
    )
    return job.catch_up().moves.read()


STREAM_PRICE_CHANGES_SQL = f"""
    SELECT seq, symbol, ingest_time, price,
        lag(price) OVER (PARTITION BY symbol ORDER BY ingest_time, seq) AS previous_price
    FROM {sql.DISTINCT_TICKS} QUALIFY price IS DISTINCT FROM previous_price
"""


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a symbol's price has moved one percent since its previous alert."""
    job = PriceAlertJob(
        stream_table(spark, data_dir, "ticks"), new_scratch_path(spark, "alerts")
    )
    return job.catch_up().moves.read()


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed outages by sessionizing each symbol's ticks on gaps in polling."""
    job = FeedSessionJob(
        stream_table(spark, data_dir, "ticks"), new_scratch_path(spark, "sessions")
    )
    return job.catch_up().report()


STREAM_FEED_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, ingest_time - INTERVAL 30 SECOND
            > lag(ingest_time) OVER (PARTITION BY symbol ORDER BY ingest_time) AS after_gap
        FROM {sql.VALID_TICKS}
    ),
    numbered AS (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY symbol ORDER BY ingest_time) AS session_no FROM marked
    )
    SELECT symbol, min(ingest_time) AS session_start, max(ingest_time) AS session_end, count(*) AS tick_count,
        count(*) > 1 AND count(DISTINCT trade_time) = 1 AS frozen
    FROM numbered GROUP BY symbol, session_no
"""


def stream_first_point_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the streams of watchlist adds and chart points to measure each subscriber's time to first point."""
    job = FirstPointJob(
        stream_table(spark, data_dir, "watch_events"),
        stream_table(spark, data_dir, "channel_messages"),
        read_table(spark, data_dir, "subscribers"),
        new_scratch_path(spark, "waits"),
    )
    return job.catch_up().waits.read().drop("event_time", "channel")


STREAM_FIRST_POINT_WAIT_SQL = f"""
    SELECT e.seq AS add_seq, subscriber_id, e.symbol, arg_min(p.seq, (ingest_time, p.seq)) AS point_seq,
        min(epoch_us(ingest_time) - epoch_us(event_time)) / 1e6 AS wait_seconds
    FROM watch_events e JOIN subscribers s USING (subscriber_id)
    LEFT JOIN {sql.POINTS} p ON p.channel = s.channel AND p.symbol = e.symbol
        AND ingest_time BETWEEN event_time AND event_time + INTERVAL 60 SECOND
    WHERE watch_action = 'add' AND e.symbol IS NOT NULL GROUP BY ALL
"""
