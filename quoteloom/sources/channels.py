"""Pub/sub channels from which web servers consume summaries."""

import importlib
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import islice
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from quoteloom import schemas
from quoteloom.sources.log import CommitLog, Partitioning
from quoteloom.sources.tables import stream_parquet

RELAYED_SCHEMA = (
    "relay_id BIGINT, partition_id INT, msg_offset BIGINT, channel STRING, ingest_time TIMESTAMP, "
    "payload BINARY, msg_key BINARY"
)

# Channel names are high-cardinality and case-sensitive, so partition by a hash of the name.
CHANNEL_BUCKETS = 16

MESSAGES_PER_CALL = 1_000

REDIS_SCHEME = "redis://"


class ChannelLog:
    """Log of all messages published by relays, bucketed for efficient reads by channel."""

    def __init__(self, spark: SparkSession, path: str):
        partitioning = Partitioning(
            "bucket", "INT", _channel_bucket(col("channel")), ["channel", "ingest_time"]
        )
        self.log = CommitLog(spark, path, f"{RELAYED_SCHEMA}, seq BIGINT", partitioning)

    def publish(self, messages_df: DataFrame, label: str) -> None:
        self.log.commit(
            label, lambda folder: self.log.write(self._numbered(messages_df), folder)
        )

    def read(self, channel: str | None = None) -> DataFrame:
        """Read the messages published to ``channel``, or to all channels by default."""
        df = self.log.scan(map(self.log.folder, self.log.commits()))
        if channel is not None:
            df = df.filter(
                (col("bucket") == _channel_bucket(lit(channel)))
                & (col("channel") == channel)
            )
        return df.select(*self.log.columns).drop("seq")

    def subscribe(self, channel: str | None = None) -> DataFrame:
        """Stream one or all channels with the ``schemas.CHANNEL_MESSAGES`` columns plus ``msg_key``.

        ``seq`` is unique across the log and orders messages that share a channel and timestamp.
        """
        message = col("payload").cast("string").alias("message")
        return _filter_by_channel(self.log.stream(), channel).select(
            "seq", "channel", message, "ingest_time", "msg_key"
        )

    def _numbered(self, messages_df: DataFrame) -> DataFrame:
        """Partition and sort messages and assign each a new ``seq``, interleaved by task to avoid collisions."""
        partitioned_df = self.log.arrange(messages_df.withColumn("seq", lit(None)))
        sorted_df = partitioned_df.sortWithinPartitions(
            "bucket", "channel", "ingest_time", "partition_id", "msg_offset", "relay_id"
        )
        max_tasks = int(
            messages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        row_index = monotonically_increasing_id() % 2**33
        return sorted_df.withColumn(
            "seq", self._next_seq() + row_index * max_tasks + spark_partition_id()
        )

    def _next_seq(self) -> int:
        for commit in reversed(self.log.commits()):
            if folders := self.log.partitions(commit).values():
                return self.log.scan(folders).agg(F.max("seq")).first()[0] + 1
        return 0


def stream_channel_messages(
    spark: SparkSession, path: str, channel: str | None = None
) -> DataFrame:
    """Stream the messages logged by web servers under ``path``, optionally filtered by channel."""
    return _filter_by_channel(
        stream_parquet(spark, path, schemas.CHANNEL_MESSAGES), channel
    )


class Publisher(Protocol):
    """Client that buffers messages and sends them in a batch, like a Redis pipeline."""

    def publish(self, channel: str, message: bytes) -> object: ...

    def execute(self) -> object: ...


class ExternalChannels:
    """Sink for an external pub/sub system. A retried batch may publish duplicates.

    ``connect`` runs on the executors and opens a client, for example ``lambda: redis.Redis(host).pipeline()``.
    These systems do not support null messages, so null payloads are sent as empty bytes. Message
    order is preserved per relay and topic partition.
    """

    def __init__(self, connect: Callable[[], AbstractContextManager[Publisher]]):
        self.connect = connect

    def publish(self, messages_df: DataFrame, label: str) -> None:
        connect = self.connect

        def publish_partition(rows: Iterator[Row]) -> None:
            with connect() as client:
                while batch := list(islice(rows, MESSAGES_PER_CALL)):
                    for row in batch:
                        client.publish(row.channel, bytes(row.payload or b""))
                    client.execute()

        sorted_df = messages_df.repartition(
            "relay_id", "partition_id"
        ).sortWithinPartitions("msg_offset")
        sorted_df.select("channel", "payload").foreachPartition(publish_partition)


def open_channels(spark: SparkSession, address: str) -> ChannelLog | ExternalChannels:
    """Open channels at a folder path or ``redis://host:port``. Redis requires the ``redis`` package on executors."""
    if address.startswith(REDIS_SCHEME):
        return ExternalChannels(
            lambda: importlib.import_module("redis")
            .from_url(address)
            .pipeline(transaction=False)
        )
    return ChannelLog(spark, address)


def _filter_by_channel(messages_df: DataFrame, channel: str | None) -> DataFrame:
    return (
        messages_df
        if channel is None
        else messages_df.filter(col("channel") == channel)
    )


def _channel_bucket(channel: Column) -> Column:
    return pmod(F.hash(channel), lit(CHANNEL_BUCKETS))
