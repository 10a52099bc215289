"""Streaming jobs from quote ingestion to charting, each run until all available input is processed."""

import uuid
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quoteloom.analytics.charts import explode_series
from quoteloom.functions.times import WINDOW_SECONDS
from quoteloom.maintenance.topics import quarantine_rejects
from quoteloom.plans import sql
from quoteloom.sources.channels import ChannelLog
from quoteloom.sources.replay import restore_topics
from quoteloom.sources.scratch import new_scratch_path
from quoteloom.sources.tables import read_table, stream_table, table_path
from quoteloom.sources.topics import (
    MESSAGE_ID_COLUMNS,
    QUOTE_TOPIC,
    SUMMARY_TOPIC,
    TopicFolder,
    open_quarantine_log,
)
from quoteloom.streaming.delivery import FanoutJob, RelayJob
from quoteloom.streaming.ingest import IngestJob
from quoteloom.streaming.pages import ChartEditJob, WatchlistSeriesJob
from quoteloom.streaming.recovery import RecoveryJob
from quoteloom.streaming.storage import StorageJob
from quoteloom.streaming.summary import LiveSummaryJob, SummaryJob
from quoteloom.streaming.system import QuoteSystem
from quoteloom.streaming.tail import TailJob

# Start time of each consumer of the replayed topics, in chronological order.
CONSUMER_STARTS = {
    "storage": datetime(2024, 3, 5, 14, 31, tzinfo=UTC),
    "summary": datetime(2024, 3, 6, 14, 30, 30, tzinfo=UTC),
}


def quote_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each landed quote response exactly once and return the resulting raw topics."""
    job_dir = new_scratch_path(spark, "ingest")
    topics = TopicFolder(spark, f"{job_dir}/topics")
    IngestJob(
        spark, table_path(data_dir, "quote_responses"), topics, job_dir
    ).catch_up()
    payload_text = col("payload").cast("string").alias("payload_text")
    return topics.read().select(
        col("source_id").alias("poll_id"),
        *MESSAGE_ID_COLUMNS,
        "ingest_time",
        payload_text,
    )


def symbol_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each symbol's average price per five-second window and return the decoded summary topic."""
    return _run_summary_job(spark, data_dir, by_symbol=True).published()


SYMBOL_SUMMARY_JOB_SQL = f"""
    SELECT symbol, strftime(arg_min(trade_time, (partition_id, msg_offset)), {sql.WIRE_TIME_FORMAT}) AS last_trade_time,
        strftime({sql.WINDOW_END}, {sql.WIRE_TIME_FORMAT}) AS last_sample_time, avg(price) AS average
    FROM {sql.TOPIC_QUOTES} GROUP BY ALL
"""


def batch_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one average across all symbols per five-second window, labelled by the window's first quote."""
    return _run_summary_job(spark, data_dir, by_symbol=False).published(
        with_counts=True
    )


BATCH_SUMMARY_JOB_SQL = f"""
    SELECT arg_min(symbol, (partition_id, msg_offset)) AS symbol,
        strftime(arg_min(trade_time, (partition_id, msg_offset)), {sql.WIRE_TIME_FORMAT}) AS last_trade_time,
        strftime({sql.WINDOW_END}, {sql.WIRE_TIME_FORMAT}) AS last_sample_time, avg(price) AS average,
        count(*) AS record_count
    FROM {sql.TOPIC_QUOTES} GROUP BY ALL
"""


def processing_time_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each micro-batch on a five-second processing-time trigger, using the batch time as the timestamp."""
    job_dir = new_scratch_path(spark, "live-summary")
    target = TopicFolder(spark, f"{job_dir}/topics")
    job = LiveSummaryJob(
        _open_raw_topics(spark, data_dir), QUOTE_TOPIC, target, SUMMARY_TOPIC, job_dir
    )
    query = job.start(every=f"{WINDOW_SECONDS} seconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return job.published()


def price_storage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw quote topic into a new price table with last-write-wins semantics and return the table."""
    job = StorageJob(
        _open_raw_topics(spark, data_dir),
        QUOTE_TOPIC,
        _new_namespace(),
        "stock",
        new_scratch_path(spark, "storage"),
    )
    return job.catch_up().catalog.read()


PRICE_STORAGE_JOB_SQL = f"SELECT * FROM {sql.LAST_WRITES}"


def channel_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the summary topics to their channels unchanged and return all published messages."""
    job_dir = new_scratch_path(spark, "relay")
    summaries = TopicFolder(spark, table_path(data_dir, "summary_topic"))
    channels = ChannelLog(spark, f"{job_dir}/channels")
    RelayJob(
        summaries, read_table(spark, data_dir, "relay_routes"), channels, job_dir
    ).catch_up()
    return (
        channels.read()
        .withColumn("message_hex", F.hex("payload"))
        .drop("payload", "msg_key")
    )


CHANNEL_RELAY_JOB_SQL = """
    SELECT relay_id, partition_id, msg_offset, channel, ingest_time, hex(payload) AS message_hex
    FROM summary_topic JOIN relay_routes USING (topic) WHERE ingest_time >= started_at
"""


def channel_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out channel messages to connected subscribers and return per-subscriber delivery statistics."""
    messages = stream_table(spark, data_dir, "channel_messages")
    subscribers = read_table(spark, data_dir, "subscribers")
    return (
        FanoutJob(messages, subscribers, new_scratch_path(spark, "fanout"))
        .catch_up()
        .accounts()
    )


CHANNEL_FANOUT_JOB_SQL = """
    SELECT subscriber_id, s.channel, count(seq) AS delivered_count,
        coalesce(sum(strlen(message)), 0)::BIGINT AS delivered_bytes,
        arg_min(seq, (ingest_time, seq)) AS first_seq, arg_max(seq, (ingest_time, seq)) AS last_seq
    FROM subscribers s LEFT JOIN channel_messages m
        ON m.channel = s.channel AND ingest_time >= connected_at AND ingest_time < coalesce(disconnected_at, 'infinity')
    GROUP BY ALL
"""


def watchlist_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each subscriber's chart with the latest 100 points per watched symbol since it was added."""
    job = WatchlistSeriesJob(
        stream_table(spark, data_dir, "channel_messages"),
        read_table(spark, data_dir, "subscribers"),
        stream_table(spark, data_dir, "watch_events"),
        new_scratch_path(spark, "watchlist-series"),
    )
    return explode_series(job.catch_up().series.read()).select(
        "subscriber_id", "symbol", "point_no", "x", "y"
    )


WATCHLIST_SERIES_JOB_SQL = f"""
    WITH kept AS (
        SELECT subscriber_id, w.symbol, ingest_time, seq, x, y
        FROM {sql.OPEN_WATCHES} w JOIN subscribers s USING (subscriber_id)
        LEFT JOIN {sql.POINTS} p ON p.channel = s.channel AND p.symbol = w.symbol
            AND ingest_time >= greatest(watched_since, connected_at)
            AND ingest_time < coalesce(disconnected_at, 'infinity')
        QUALIFY row_number() OVER (PARTITION BY add_seq ORDER BY ingest_time DESC, seq DESC) <= 100
    )
    SELECT subscriber_id, symbol,
        (count(seq) OVER (PARTITION BY subscriber_id, symbol ORDER BY ingest_time, seq))::INT AS point_no, x, y
    FROM kept
"""


def quotes_to_chart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run storage, summary, relay and charting end to end and return the series of all watched symbols."""
    job_dir = new_scratch_path(spark, "system")
    system = QuoteSystem(
        spark,
        _open_raw_topics(spark, data_dir),
        QUOTE_TOPIC,
        _new_namespace(),
        "stock",
        job_dir,
    )
    charts = system.catch_up().charts(read_table(spark, data_dir, "watch_events"))
    return explode_series(charts).select("symbol", "point_no", "x", "y")


QUOTES_TO_CHART_JOB_SQL = f"""
    WITH points AS (
        SELECT symbol, {sql.WINDOW_END} AS x, avg(price) AS y FROM {sql.TOPIC_QUOTES} GROUP BY symbol, x
    ),
    kept AS (SELECT * FROM points QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY x DESC) <= 100)
    SELECT symbol, (count(x) OVER (PARTITION BY symbol ORDER BY x))::INT AS point_no, x, y
    FROM (SELECT DISTINCT symbol FROM {sql.OPEN_WATCHES}) LEFT JOIN kept USING (symbol)
"""


def chart_edit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each add or remove event to the subscriber's chart immediately and log the resulting chart state."""
    job = ChartEditJob(
        stream_table(spark, data_dir, "channel_messages"),
        read_table(spark, data_dir, "subscribers"),
        stream_table(spark, data_dir, "watch_events"),
        new_scratch_path(spark, "chart-edits"),
    )
    return job.catch_up().edits.read()


def topic_tail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw topics, start two consumers mid-replay at the latest offsets, and report what each received."""
    job_dir = new_scratch_path(spark, "tail")
    archive = read_table(spark, data_dir, "quote_topic")
    topics = TopicFolder(spark, f"{job_dir}/topics")
    consumers = []
    for name, start_time in CONSUMER_STARTS.items():
        restore_topics(archive, topics, as_of=start_time)
        consumers.append((TailJob(topics, None, name, job_dir), start_time))
    restore_topics(archive, topics)
    return reduce(
        DataFrame.union,
        [job.catch_up().report(start_time) for job, start_time in consumers],
    )


TOPIC_TAIL_JOB_SQL = f"""
    WITH starts(consumer_name, started_at) AS (
        VALUES ('storage', TIMESTAMPTZ '2024-03-05 14:31:00+00'), ('summary', TIMESTAMPTZ '2024-03-06 14:30:30+00')
    ),
    marked AS (
        SELECT *, bool_or(ingest_time >= started_at)
            OVER (PARTITION BY consumer_name, topic, partition_id ORDER BY msg_offset) AS received
        FROM {sql.DECODED_MESSAGES}, starts
    )
    SELECT consumer_name, topic, partition_id, max(msg_offset) FILTER (NOT received) AS last_skipped_offset,
        count(*) FILTER (received) AS received_count,
        count(*) FILTER (received AND ingest_time < started_at) AS backdated_count,
        count(*) FILTER (received AND reason IS NULL) AS quote_count,
        min(msg_offset) FILTER (received) AS first_offset, max(msg_offset) FILTER (received) AS last_offset
    FROM marked GROUP BY ALL
"""


def quarantine_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and republish quotes that were quarantined only for formatting errors."""
    job_dir = new_scratch_path(spark, "recovery")
    quarantine_rejects(
        read_table(spark, data_dir, "quote_topic"), f"{job_dir}/rejects", "load"
    )
    source = open_quarantine_log(spark, f"{job_dir}/rejects")
    target = TopicFolder(spark, f"{job_dir}/topics")
    return RecoveryJob(source, target, QUOTE_TOPIC, job_dir).catch_up().outcomes.read()


def _open_raw_topics(spark: SparkSession, data_dir: str) -> TopicFolder:
    return TopicFolder(spark, table_path(data_dir, "quote_topic"))


def _run_summary_job(spark: SparkSession, data_dir: str, by_symbol: bool) -> SummaryJob:
    job_dir = new_scratch_path(spark, "summary")
    source = _open_raw_topics(spark, data_dir)
    target = TopicFolder(spark, f"{job_dir}/topics")
    return SummaryJob(
        source, QUOTE_TOPIC, target, SUMMARY_TOPIC, job_dir, by_symbol=by_symbol
    ).catch_up()


def _new_namespace() -> str:
    return f"quotes_{uuid.uuid4().hex}"
