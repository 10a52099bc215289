"""Queries that decode, repair and audit the raw topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.analytics import topics
from quoteloom.functions.quotes import accepted_quotes, decode_quotes, utf8_text
from quoteloom.functions.times import format_wire_time
from quoteloom.maintenance.backfill import BackfilledSummaries
from quoteloom.maintenance.topics import (
    quarantine_rejects,
    repair_report,
    repair_timestamps,
    republish_ticks,
)
from quoteloom.plans import sql
from quoteloom.sources.scratch import new_scratch_path
from quoteloom.sources.tables import read_table
from quoteloom.sources.topics import MESSAGE_ID_COLUMNS, QUOTE_TOPIC, TopicFolder


def quote_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid raw messages into typed quotes."""
    quotes = accepted_quotes(decode_quotes(read_table(spark, data_dir, "quote_topic")))
    return quotes.select(
        *MESSAGE_ID_COLUMNS, "ingest_time", "symbol", "price", "trade_time"
    )


QUOTE_PARSE_SQL = f"""
    SELECT topic, partition_id, msg_offset, ingest_time, symbol, price, trade_time
    FROM {sql.DECODED_MESSAGES} WHERE reason IS NULL
"""


def quote_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw messages, each with the first matching rejection reason."""
    rejects = quarantine_rejects(
        read_table(spark, data_dir, "quote_topic"),
        new_scratch_path(spark, "quarantine"),
        "rejects",
    )
    return rejects.select(*MESSAGE_ID_COLUMNS, "reason")


QUOTE_REJECTS_SQL = f"""
    SELECT topic, partition_id, msg_offset, reason FROM {sql.DECODED_MESSAGES} WHERE reason IS NOT NULL
"""


def tick_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archived ticks as raw quote messages, then read them back from the topic and decode them."""
    target = TopicFolder(spark, new_scratch_path(spark, "republished"))
    republish_ticks(
        read_table(spark, data_dir, "ticks"), target, QUOTE_TOPIC, "archive"
    )
    return decode_quotes(target.read(QUOTE_TOPIC)).select(
        col("source_id").alias("seq"),
        "ingest_time",
        utf8_text("payload").alias("payload_text"),
        "symbol",
        "price",
        format_wire_time("trade_time").alias("trade_time_text"),
    )


def topic_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quote topic as text, in offset order from the earliest offset of each partition."""
    return topics.replay(_quote_messages(spark, data_dir))


TOPIC_REPLAY_SQL = """
    SELECT partition_id, msg_offset, row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) AS read_no,
        ingest_time, octet_length(payload)::INT AS payload_bytes, try(decode(payload)) AS payload_text
    FROM quote_topic WHERE topic = 'stock-price'
"""


def summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate on-time quotes, backfill late-arriving ones, and return the windows that changed."""
    table = BackfilledSummaries(spark, new_scratch_path(spark, "backfill"))
    table.load(_quote_messages(spark, data_dir), "topic")
    table.backfill()
    return table.corrections()


SUMMARY_BACKFILL_SQL = f"""
    WITH marked AS (
        SELECT *, ingest_time + INTERVAL 10 SECOND
            < max(ingest_time) OVER (PARTITION BY partition_id ORDER BY msg_offset) AS is_late
        FROM {sql.DECODED_MESSAGES} WHERE topic = 'stock-price'
    )
    SELECT symbol, {sql.WINDOW_END} AS window_end, count(*) FILTER (NOT is_late) AS old_count,
        avg(price) FILTER (NOT is_late) AS old_average, count(*) AS new_count, avg(price) AS new_average
    FROM marked WHERE reason IS NULL GROUP BY symbol, window_end HAVING bool_or(is_late)
"""


def legacy_timestamp_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw topics, correcting timestamps that producers sent in epoch seconds instead of milliseconds."""
    return repair_report(
        repair_timestamps(
            read_table(spark, data_dir, "quote_topic"),
            new_scratch_path(spark, "repaired"),
        )
    )


LEGACY_TIMESTAMP_REPAIR_SQL = f"""
    SELECT topic, partition_id, msg_offset, year(ingest_time) = 1970 AS repaired,
        CASE WHEN repaired THEN to_timestamp(epoch_us(ingest_time) // 1000) ELSE ingest_time END AS true_time,
        CASE WHEN reason IS NULL THEN (epoch_us(true_time) - epoch_us(trade_time)) / 1e6 END AS quote_age_seconds
    FROM {sql.DECODED_MESSAGES}
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every partition of the quote and summary topics for offset gaps and duplicate messages."""
    return topics.offset_audit(
        {
            name: read_table(spark, data_dir, name)
            for name in ("quote_topic", "summary_topic")
        }
    )


TOPIC_OFFSET_AUDIT_SQL = """
    WITH messages AS (
        SELECT 'quote_topic' AS source_table, * FROM quote_topic UNION ALL SELECT 'summary_topic', * FROM summary_topic
    ),
    marked AS (
        SELECT *, msg_offset - 1
                - lag(msg_offset) OVER (PARTITION BY source_table, topic, partition_id ORDER BY msg_offset) AS gap,
            row_number() OVER (
                PARTITION BY source_table, topic, ingest_time, payload ORDER BY partition_id, msg_offset
            ) AS copy_no
        FROM messages
    )
    SELECT source_table, topic, partition_id, count(*) AS message_count, min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset, coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
        count(*) FILTER (gap > 0) AS hole_count, count(*) FILTER (copy_no > 1) AS resent_count
    FROM marked GROUP BY ALL
"""


def late_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages each allowed-lateness threshold would drop, to help choose a watermark delay."""
    return topics.late_message_report(read_table(spark, data_dir, "quote_topic"))


LATE_MESSAGE_REPORT_SQL = """
    WITH marked AS (
        SELECT *, max(ingest_time) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) AS latest
        FROM quote_topic
    ),
    trials AS (SELECT topic, ingest_time, latest, unnest([0, 1, 5, 10, 60, 600]) AS allowed_seconds FROM marked)
    SELECT topic, allowed_seconds, count(*) AS message_count,
        count(*) FILTER (latest > ingest_time + to_seconds(allowed_seconds)) AS late_count,
        late_count / message_count AS late_share
    FROM trials GROUP BY topic, allowed_seconds
"""


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by profiling quote payload fields and their JSON types per day."""
    return topics.payload_field_profile(read_table(spark, data_dir, "quote_topic"))


PAYLOAD_FIELD_CENSUS_SQL = f"""
    WITH quotes AS (
        SELECT ingest_time::DATE AS ingest_date, json_extract(document, '$[0]') AS quote,
            count(*) OVER (PARTITION BY ingest_time::DATE) AS day_total
        FROM {sql.DECODED_MESSAGES} WHERE json_type(document, '$[0]') = 'OBJECT'
    ),
    fields AS (
        SELECT ingest_date, day_total, unnest(json_keys(quote)) AS field_name, unnest(json_type(quote, '$.*')) AS kind
        FROM quotes
    )
    SELECT ingest_date, field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
        count(*) AS message_count, count(*) / max(day_total) AS message_share
    FROM fields GROUP BY ALL
"""


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw message rejection rate per topic and hour, with counts by reason."""
    return topics.feed_quality_report(read_table(spark, data_dir, "quote_topic"))


FEED_QUALITY_REPORT_SQL = f"""
    SELECT topic, date_trunc('hour', ingest_time) AS hour_start, count(*) AS message_count,
        count(*) FILTER (reason IS NULL) AS valid_count, count(*) FILTER (reason = 'bad_encoding') AS bad_encoding,
        count(*) FILTER (reason = 'bad_json') AS bad_json, count(*) FILTER (reason = 'no_quote') AS no_quote,
        count(*) FILTER (reason = 'bad_symbol') AS bad_symbol, count(*) FILTER (reason = 'bad_price') AS bad_price,
        count(*) FILTER (reason = 'bad_time') AS bad_time, count(reason) / count(*) AS reject_share
    FROM {sql.DECODED_MESSAGES} GROUP BY ALL
"""


def first_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest valid quote in each raw topic partition, showing how far back it can be replayed."""
    return topics.first_quotes(read_table(spark, data_dir, "quote_topic"))


FIRST_QUOTES_SQL = f"""
    {QUOTE_PARSE_SQL} QUALIFY row_number() OVER (PARTITION BY topic, partition_id ORDER BY msg_offset) = 1
"""


def relay_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unrouted messages and duplicate channel routes for each summary topic."""
    messages = read_table(spark, data_dir, "summary_topic")
    routes = read_table(spark, data_dir, "relay_routes")
    return topics.relay_coverage(messages, routes)


RELAY_COVERAGE_SQL = """
    WITH counts AS (
        SELECT topic, count(*) AS message_count, count(*) FILTER (
            NOT EXISTS (SELECT * FROM relay_routes r WHERE r.topic = m.topic AND r.started_at <= m.ingest_time)
        ) AS missed_count
        FROM summary_topic m GROUP BY topic
    )
    SELECT topic, count(relay_id) AS relay_count, count(relay_id) - count(DISTINCT channel) AS repeated_routes,
        min(started_at) AS relayed_since, message_count, missed_count
    FROM counts LEFT JOIN relay_routes USING (topic) GROUP BY ALL
"""


def _quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_topic").filter(
        col("topic") == QUOTE_TOPIC
    )
