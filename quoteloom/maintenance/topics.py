"""One-off jobs for raw quote topics: quarantining, republishing and timestamp repair."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_millis, when, year

from quoteloom.functions.quotes import decode_quotes, encode_quote, rejected_messages
from quoteloom.functions.ticks import valid_ticks
from quoteloom.functions.times import seconds_between, utc_date
from quoteloom.sources.tables import save_table
from quoteloom.sources.topics import MESSAGE_ID_COLUMNS, Topics, open_quarantine_log


def quarantine_rejects(messages: DataFrame, path: str, label: str) -> DataFrame:
    """Append messages without a valid quote to the quarantine table at ``path``, and return them."""
    quarantine = open_quarantine_log(messages.sparkSession, path)
    quarantine.append(rejected_messages(decode_quotes(messages)), label)
    return quarantine.read(label)


def republish_ticks(ticks: DataFrame, target: Topics, topic: str, label: str) -> None:
    """Publish deduplicated valid ticks as raw quote messages, keeping ``ingest_time`` and using ``seq`` as source id."""
    messages = (
        valid_ticks(ticks)
        .distinct()
        .select(
            lit(topic).alias("topic"),
            "ingest_time",
            encode_quote("symbol", "price", "trade_time").alias("payload"),
            col("seq").alias("source_id"),
        )
    )
    target.publish(messages, label)


def repair_timestamps(messages: DataFrame, path: str) -> DataFrame:
    """Write a copy of a topic, fixing timestamps where epoch seconds were sent as epoch milliseconds.

    Affected timestamps fall in 1970. The copy preserves offsets and payloads, and a ``repaired``
    column flags the changed messages.
    """
    is_legacy = year(utc_date("ingest_time")) == 1970
    repaired_time = when(
        is_legacy, timestamp_seconds(unix_millis("ingest_time"))
    ).otherwise(col("ingest_time"))
    return save_table(
        messages.withColumns({"repaired": is_legacy, "ingest_time": repaired_time}),
        path,
    )


def repair_report(repaired: DataFrame) -> DataFrame:
    """Return each message of a repaired topic with its quote age, as a sanity check on the timestamp."""
    quote_age = when(
        col("reason").isNull(), seconds_between("trade_time", "ingest_time")
    )
    return decode_quotes(repaired).select(
        *MESSAGE_ID_COLUMNS,
        "repaired",
        col("ingest_time").alias("true_time"),
        quote_age.alias("quote_age_seconds")
    )
