"""Consumers that start reading live topics from the latest offset."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from quoteloom.sources.log import CommitLog
from quoteloom.sources.topics import (
    MESSAGE_ID_COLUMNS,
    OFFSETS_SCHEMA,
    PARTITION,
    Topics,
    skipped_offsets,
)
from quoteloom.streaming.job import QuoteConsumer

QUOTES_SCHEMA = f"{OFFSETS_SCHEMA}, ingest_time TIMESTAMP, symbol STRING, price DOUBLE, trade_time TIMESTAMP"


class TailJob(QuoteConsumer):
    """Appends quotes published after the consumer's first start to ``quotes``, from one topic or all topics.

    Each ``consumer_name`` has its own starting offsets, checkpoint and tables under ``folder``.
    """

    def __init__(
        self, source: Topics, topic: str | None, consumer_name: str, folder: str
    ):
        consumer_folder = f"{folder}/{consumer_name}"
        super().__init__(
            source.from_newest(consumer_folder).stream(topic), consumer_folder
        )
        self.consumer_name = consumer_name
        self.quotes = CommitLog(self.spark, f"{consumer_folder}/quotes", QUOTES_SCHEMA)

    def process_quotes(self, quotes: DataFrame, label: str) -> None:
        self.quotes.append(quotes, label)

    def report(self, started_at: datetime) -> DataFrame:
        """Return offsets and message counts per partition, including how many are timestamped before ``started_at``."""
        quotes = self.quotes.read().select(
            *MESSAGE_ID_COLUMNS, "ingest_time", lit(True).alias("is_quote")
        )
        received = quotes.union(
            self.quarantine.read().select(
                *MESSAGE_ID_COLUMNS, "ingest_time", lit(False)
            )
        )
        skipped = (
            skipped_offsets(self.spark, self.folder)
            .read()
            .withColumnRenamed("msg_offset", "skipped")
        )
        all_offsets = received.unionByName(skipped, allowMissingColumns=True)
        return all_offsets.groupBy(
            lit(self.consumer_name).alias("consumer_name"), *PARTITION
        ).agg(
            F.max("skipped").alias("last_skipped_offset"),
            count("msg_offset").alias("received_count"),
            count_if(col("ingest_time") < started_at).alias("backdated_count"),
            count_if("is_quote").alias("quote_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
