"""Ingestion of quote service responses from the landing folder into the raw quote topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from quoteloom import schemas
from quoteloom.functions.quotes import poll_failed
from quoteloom.sources.keyed import KeyedTable
from quoteloom.sources.log import CommitLog
from quoteloom.sources.scratch import cached
from quoteloom.sources.tables import stream_parquet
from quoteloom.sources.topics import DEFAULT_TOPIC, Topics
from quoteloom.streaming.job import StreamJob

POLL_KEY = ["poll_id", "finished_at"]
SEEN_POLLS_SCHEMA = "poll_id BIGINT, finished_at TIMESTAMP"


class IngestJob(StreamJob):
    """Publishes each poll's response once, unchanged and unkeyed, with its finish time as the timestamp.

    Polls without a response go to ``failed_polls``. Duplicates can arrive arbitrarily late, so polls are
    deduplicated against ``seen_polls``. Each batch reads only the time partitions that it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        target: Topics,
        folder: str,
        default_topic: str = DEFAULT_TOPIC,
        files_per_batch: int | None = None,
    ):
        super().__init__(
            stream_parquet(spark, landing, schemas.QUOTE_RESPONSES, files_per_batch),
            folder,
        )
        self.target = target
        self.default_topic = default_topic
        self.failed_polls = CommitLog(
            spark, f"{folder}/failed_polls", schemas.QUOTE_RESPONSES
        )
        self.seen_polls = KeyedTable.in_time(
            spark, f"{folder}/seen_polls", SEEN_POLLS_SCHEMA, POLL_KEY, "finished_at"
        )

    def process(self, batch: DataFrame, label: str) -> None:
        with cached(
            batch.distinct().join(
                self.seen_polls.matching(batch), POLL_KEY, "left_anti"
            )
        ) as new_polls:
            messages = new_polls.filter(~poll_failed()).select(
                coalesce("topic", lit(self.default_topic)).alias("topic"),
                col("finished_at").alias("ingest_time"),
                col("response").cast("binary").alias("payload"),
                col("poll_id").alias("source_id"),
            )
            self.failed_polls.append(new_polls.filter(poll_failed()), label)
            self.target.publish(messages, label)
            # Mark polls as seen last, so a replay after a failure does not drop them as duplicates.
            self.seen_polls.upsert(new_polls, label)
