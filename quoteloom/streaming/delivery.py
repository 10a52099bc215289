"""Jobs that relay summary topics to channels and fan out channel messages to subscribers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    timestamp_micros,
)

from quoteloom.functions.ticks import ARRIVAL_ORDER
from quoteloom.functions.times import END_OF_TIME
from quoteloom.operators.intervals import interval_join
from quoteloom.operators.joins import lookup_join
from quoteloom.sources.channels import ChannelLog, ExternalChannels
from quoteloom.sources.log import CommitLog
from quoteloom.sources.topics import Topics
from quoteloom.streaming.job import SideTable, StreamJob, resolve_side_table

MESSAGES_SCHEMA = "channel STRING, seq BIGINT, ingest_time TIMESTAMP, message_bytes INT"
DELIVERIES_SCHEMA = (
    "subscriber_id BIGINT, seq BIGINT, ingest_time TIMESTAMP, message_bytes INT"
)


def build_single_route(spark: SparkSession, topic: str, channel: str) -> DataFrame:
    """Build a routing table with one relay that forwards every message in ``topic`` to ``channel``."""
    return spark.range(1, numPartitions=1).select(
        col("id").alias("relay_id"),
        lit(topic).alias("topic"),
        lit(channel).alias("channel"),
        timestamp_micros(lit(-END_OF_TIME)).alias("started_at"),
    )


class RelayJob(StreamJob):
    """Forwards payloads, byte for byte, from topics to channels.

    Each row of ``routes`` is an independent relay that forwards its topic from ``started_at`` onward.
    All relays share one query, so each topic is read only once.
    """

    def __init__(
        self,
        source: Topics,
        routes: SideTable,
        target: ChannelLog | ExternalChannels,
        folder: str,
        topic: str | None = None,
    ):
        super().__init__(source.stream(topic), folder)
        self.routes = routes
        self.target = target

    def process(self, batch: DataFrame, label: str) -> None:
        relayed = batch.join(resolve_side_table(self.routes), "topic").filter(
            col("ingest_time") >= col("started_at")
        )
        self.target.publish(relayed, label)


class FanoutJob(StreamJob):
    """Writes a record to ``deliveries`` for each message and each subscriber connected to its channel.

    Records reference their message by ``seq`` instead of copying the text. The ``messages`` table
    lists each message once, whether or not it was delivered.
    """

    def __init__(self, messages: DataFrame, subscribers: SideTable, folder: str):
        message_bytes = coalesce(octet_length("message"), lit(0)).alias("message_bytes")
        super().__init__(
            messages.select("channel", *ARRIVAL_ORDER, message_bytes), folder
        )
        self.subscribers = subscribers
        self.messages = CommitLog(self.spark, f"{folder}/messages", MESSAGES_SCHEMA)
        self.deliveries = CommitLog(
            self.spark, f"{folder}/deliveries", DELIVERIES_SCHEMA
        )

    def process(self, batch: DataFrame, label: str) -> None:
        connections = resolve_side_table(self.subscribers).withColumnsRenamed(
            {"connected_at": "start", "disconnected_at": "end"}
        )
        self.messages.append(batch, label)
        self.deliveries.append(
            interval_join(self.messages.read(label), connections, ["channel"]), label
        )

    def accounts(self) -> DataFrame:
        """Return each subscriber's delivered message count, byte total, and first and last ``seq``."""
        by_subscriber = self.deliveries.read().groupBy("subscriber_id")
        delivery_totals = by_subscriber.agg(
            count("*").alias("delivered_count"),
            F.sum("message_bytes").alias("delivered_bytes"),
            F.min("ingest_time").alias("first_time"),
            F.max("ingest_time").alias("last_time"),
        )
        stats = resolve_side_table(self.subscribers).join(
            delivery_totals, "subscriber_id", "left"
        )
        # A subscriber gets all messages with a given timestamp or none, so break ties on the much smaller messages table.
        for bound, agg_func in (("first", F.min), ("last", F.max)):
            join_keys = ["channel", f"{bound}_time"]
            messages = self.messages.read().withColumnRenamed(
                "ingest_time", f"{bound}_time"
            )
            stats = lookup_join(
                stats,
                messages.groupBy(join_keys).agg(agg_func("seq").alias(f"{bound}_seq")),
                join_keys,
                "left",
            )
        total_cols = [
            coalesce(name, lit(0)).alias(name)
            for name in ("delivered_count", "delivered_bytes")
        ]
        return stats.select(
            "subscriber_id", "channel", *total_cols, "first_seq", "last_seq"
        )
