"""Topic sources and sinks: partitioned logs of binary messages, backed by a Parquet folder or Kafka."""

import copy
from datetime import datetime
from itertools import takewhile
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    isnull,
    lit,
    max_by,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from quoteloom import schemas
from quoteloom.operators.groups import GROUP_LIMIT
from quoteloom.operators.scan import running_sum, scan_in_time
from quoteloom.session import configure
from quoteloom.sources import files
from quoteloom.sources.log import CommitLog, label_of

# Default topic names for producer output, quote input and summary output.
DEFAULT_TOPIC = "stock"
QUOTE_TOPIC = "stock-price"
SUMMARY_TOPIC = "average-stock-price"

PARTITION = ("topic", "partition_id")
MESSAGE_ID_COLUMNS = (*PARTITION, "msg_offset")
OFFSETS_SCHEMA = "topic STRING, partition_id INT, msg_offset BIGINT"

# Snapshot the latest offsets after this many commits, so publishing does not have to scan older commits.
NOTE_OFFSETS_AFTER = 8

DEFAULT_PARTITIONS = 8

KAFKA_SCHEME = "kafka://"

# Prefix of the marker file, stored with a consumer's starting offsets, that names the last backlog-only commit.
_BACKLOG_PREFIX = "_backlog."


class Topics(Protocol):
    """Interface for reading and writing topics. Messages are read with the ``schemas.TOPIC_MESSAGES`` columns."""

    def read(self, topic: str | None = None) -> DataFrame:
        """Read all messages from ``topic``, or from every topic if it is None."""

    def stream(self, topic: str | None = None) -> DataFrame:
        """Stream messages from one topic or all topics. Each query is an independent consumer."""

    def from_newest(self, consumer_folder: str) -> "Topics":
        """Return a view whose streams skip all messages that existed when the consumer first started.

        The starting position is an offset per partition, not a timestamp, and is persisted in the
        consumer's folder. Messages appended later are received regardless of their timestamps.
        """

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append rows of ``topic``, ``ingest_time``, ``payload`` and optionally ``msg_key``.

        An optional ``source_id`` is stored as a header that identifies the message's source record.
        """


class TopicFolder:
    """Topics backed by a Parquet folder. Publishing is idempotent per label.

    If ``since`` is set, readers skip messages with an earlier ``ingest_time``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: int = DEFAULT_PARTITIONS,
        files_per_batch: int | None = None,
        since: datetime | None = None,
    ):
        self.spark = spark
        self.partitions = partitions
        self.files_per_batch = files_per_batch
        self.since = since
        self.log = CommitLog(spark, path, f"{schemas.TOPIC_MESSAGES}, source_id BIGINT")
        self._offsets = CommitLog(spark, f"{path}/_offsets", OFFSETS_SCHEMA)
        self._skipped: DataFrame | None = None
        self._last_skipped_commit: str | None = None

    def read(self, topic: str | None = None) -> DataFrame:
        if not files.list_names(self.spark, self.log.path):
            return self.log.read()
        reader = self.spark.read.schema(self.log.schema).option(
            "recursiveFileLookup", True
        )
        return self._select(reader.parquet(self.log.path), topic)

    def stream(self, topic: str | None = None) -> DataFrame:
        messages = self._select(self.log.stream(self.files_per_batch), topic)
        if self._skipped is None:
            return messages
        if self._last_skipped_commit:
            messages = messages.filter(
                ~self._in_commits_up_to(self._last_skipped_commit)
            )
        joined = messages.join(
            self._skipped.withColumnRenamed("msg_offset", "skipped"),
            list(PARTITION),
            "left",
        )
        return joined.filter("skipped IS NULL OR msg_offset > skipped").select(
            messages.columns
        )

    def from_newest(self, consumer_folder: str) -> "TopicFolder":
        start_log = skipped_offsets(self.spark, consumer_folder)
        if not start_log.is_done("start"):
            start_log.commit(
                "start", lambda folder: self._write_start(start_log, folder)
            )
        backlog_markers = files.list_names(
            self.spark, start_log.folder(start_log.find("start")), _BACKLOG_PREFIX
        )
        view = copy.copy(self)
        view._skipped = start_log.read()
        view._last_skipped_commit = (
            backlog_markers[0].removeprefix(_BACKLOG_PREFIX)
            if backlog_markers
            else None
        )
        return view

    def publish(self, messages: DataFrame, label: str) -> None:
        """Append messages in time order, assigning contiguous offsets within each partition.

        Messages with the same key share a partition. Unkeyed messages are distributed across all partitions.
        """
        if self.log.is_done(label):
            return
        unkeyed_hash = xxhash64("ingest_time", "source_id")
        partition_hash = when(col("msg_key").isNull(), unkeyed_hash).otherwise(
            xxhash64("msg_key")
        )
        partitioned = _with_optional_columns(messages).withColumns(
            {
                "partition_id": pmod(partition_hash, lit(self.partitions)).cast("int"),
                "is_new": lit(True),
            }
        )
        # Each last-offset row has a null timestamp, so it sorts first and seeds the sum with the offsets already used.
        rows = partitioned.unionByName(self._last_offsets(), allowMissingColumns=True)
        offset_count = when(col("is_new"), 1).otherwise(col("msg_offset") + 1)
        order_cols = ["ingest_time", "source_id", partition_hash]
        if messages.count() > GROUP_LIMIT:
            numbered = scan_in_time(
                rows, PARTITION, order_cols, in_use=running_sum(offset_count)
            )
        else:
            # The batch is small enough to sort in one task, so a plain window saves several stages.
            window = (
                Window.partitionBy(*PARTITION)
                .orderBy(*order_cols)
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            numbered = rows.withColumn("in_use", F.sum(offset_count).over(window))
        self.log.append(
            numbered.filter("is_new").withColumn("msg_offset", col("in_use") - 1), label
        )

    def _write_start(self, start_log: CommitLog, folder: str) -> None:
        """Write each partition's latest offset and mark the last commit that those offsets fully cover."""
        # List commits before reading messages, so a concurrent commit is not mistaken for backlog.
        last_commit = self.log.commits(-1)
        offsets = (
            self.read().groupBy(*PARTITION).agg(F.max("msg_offset").alias("msg_offset"))
        )
        # Messages with a null topic or partition are not covered by any offset.
        has_null_id = greatest(*map(isnull, MESSAGE_ID_COLUMNS))
        observation = Observation()
        start_log.write(
            start_log.arrange(offsets).observe(
                observation, count_if(has_null_id).alias("unplaced")
            ),
            folder,
        )
        if last_commit and self.since is None and not observation.get["unplaced"]:
            files.write_text(
                self.spark, f"{folder}/{_BACKLOG_PREFIX}{last_commit[0]}", ""
            )

    def _in_commits_up_to(self, commit: str) -> Column:
        """Return a predicate for messages in ``commit`` or earlier. Spark evaluates it without opening the files."""
        lower_bound, commit_path = (
            files.qualify_path(self.spark, self.log.folder(name))
            for name in ("", commit)
        )
        file_path = col("_metadata.file_path")
        return file_path.between(lower_bound, commit_path) | file_path.startswith(
            f"{commit_path}/"
        )

    def _last_offsets(self) -> DataFrame:
        """Return each partition's latest offset, using the last snapshot and the commits after it."""
        snapshot_commit = max(map(label_of, self._offsets.commits(-1)), default="")
        new_commits = list(
            takewhile(
                lambda commit: commit > snapshot_commit, reversed(self.log.commits())
            )
        )[::-1]
        offsets = self.log.scan(map(self.log.folder, new_commits)).select(
            *MESSAGE_ID_COLUMNS
        )
        if snapshot_commit:
            offsets = offsets.union(self._offsets.read(snapshot_commit))
        latest_offsets = offsets.groupBy(*PARTITION).agg(
            F.max("msg_offset").alias("msg_offset")
        )
        if len(new_commits) < NOTE_OFFSETS_AFTER:
            return latest_offsets
        self._offsets.append(latest_offsets, new_commits[-1])
        return self._offsets.read(new_commits[-1])

    def _select(self, messages: DataFrame, topic: str | None) -> DataFrame:
        if self.since is not None:
            messages = messages.filter(col("ingest_time") >= self.since)
        return messages if topic is None else messages.filter(col("topic") == topic)


class KafkaTopics:
    """Topics on a Kafka cluster, accessed through Spark's ``spark-sql-kafka`` connector.

    The connector has at-least-once write semantics, so a retried batch can produce duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        since: datetime | None = None,
        **options: str,
    ):
        self.spark = configure(spark)
        self.since = since
        self.options = {"kafka.bootstrap.servers": servers, **options}

    def read(self, topic: str | None = None) -> DataFrame:
        return from_kafka_records(
            self.spark.read.load(format="kafka", **self.reader_options(topic))
        )

    def stream(self, topic: str | None = None) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.load(format="kafka", **self.reader_options(topic))
        )

    def from_newest(self, consumer_folder: str) -> "KafkaTopics":
        # The connector persists its starting offsets in the consumer's checkpoint.
        view = copy.copy(self)
        view.since, view.options = None, {**self.options, "startingOffsets": "latest"}
        return view

    def publish(self, messages: DataFrame, label: str) -> None:
        to_kafka_records(messages).write.save(
            format="kafka", mode="append", **self.options
        )

    def reader_options(self, topic: str | None) -> dict[str, str]:
        subscribe_options = (
            {"subscribePattern": ".*"} if topic is None else {"subscribe": topic}
        )
        start_options = {"startingOffsets": "earliest"}
        if self.since is not None:
            start_options = {
                "startingTimestamp": str(int(self.since.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            "includeHeaders": "true",
            **subscribe_options,
            **start_options,
            **self.options,
        }


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka sink schema. The sink cannot set record timestamps, so they go in a header."""
    headers = {
        "ingest_micros": unix_micros("ingest_time"),
        "source_id": col("source_id"),
    }
    header_structs = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in headers.items()
    ]
    return _with_optional_columns(messages).select(
        "topic",
        col("msg_key").alias("key"),
        col("payload").alias("value"),
        array(*header_structs).alias("headers"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages. Records from other producers keep their Kafka timestamp."""

    def parse_long_header(name: str) -> Column:
        entry = get(F.filter("headers", lambda entry: entry["key"] == name), 0)
        return entry["value"].cast("string").try_cast("bigint")

    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").alias("partition_id"),
        "topic",
        coalesce(
            timestamp_micros(parse_long_header("ingest_micros")), "timestamp"
        ).alias("ingest_time"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
        parse_long_header("source_id").alias("source_id"),
    )


def open_topics(
    spark: SparkSession,
    address: str,
    since: datetime | None = None,
    batch_size: int | None = None,
    partitions: int = DEFAULT_PARTITIONS,
) -> Topics:
    """Open the topics at ``address``, either ``kafka://host:port[,host:port]`` or a folder path.

    ``batch_size`` limits each micro-batch to that many Kafka messages, or files for a folder.
    ``partitions`` sets the number of partitions per topic when publishing to a folder.
    """
    if address.startswith(KAFKA_SCHEME):
        options = {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
        return KafkaTopics(spark, address.removeprefix(KAFKA_SCHEME), since, **options)
    return TopicFolder(spark, address, partitions, batch_size, since)


def get_latest_per_key(messages: DataFrame) -> DataFrame:
    """Return the latest payload for each topic and key, as log compaction would retain."""
    return messages.groupBy("topic", "msg_key").agg(
        max_by("payload", "msg_offset").alias("payload")
    )


def skipped_offsets(spark: SparkSession, consumer_folder: str) -> CommitLog:
    """Open the log of the last offset skipped in each partition by a consumer that started from the newest message."""
    return CommitLog(spark, f"{consumer_folder}/skipped_offsets", OFFSETS_SCHEMA)


def open_quarantine_log(spark: SparkSession, path: str) -> CommitLog:
    """Open a table of rejected messages with their original payloads and rejection reasons."""
    return CommitLog(spark, path, f"{schemas.TOPIC_MESSAGES}, reason STRING")


def _with_optional_columns(messages: DataFrame) -> DataFrame:
    optional_cols = [
        (col(name) if name in messages.columns else lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in (("msg_key", "binary"), ("source_id", "bigint"))
    ]
    return messages.select("topic", "ingest_time", "payload", *optional_cols)
