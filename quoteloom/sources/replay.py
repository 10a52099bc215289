"""Replay archived data to a streaming job incrementally, in its original arrival order."""

import uuid
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quoteloom.operators.joins import lookup_join
from quoteloom.sources import files
from quoteloom.sources.log import Partitioning
from quoteloom.sources.tables import stream_parquet
from quoteloom.sources.topics import PARTITION, TopicFolder


class DailyReplay:
    """Replays an archive into the ``inbox`` folder one day at a time, oldest first.

    The archive is read once. All files for a day are published atomically, so a consumer that
    catches up after each day gets exactly one batch per day.
    """

    def __init__(self, archive_df: DataFrame, time: str, inbox: str):
        self.spark = archive_df.sparkSession
        self.archive = archive_df
        self.days = Partitioning.by_date("replay_date", time)
        self.inbox = inbox

    def stream(self) -> DataFrame:
        files.make_folder(self.spark, self.inbox)
        return stream_parquet(self.spark, self.inbox, self.archive.schema.toDDL())

    def release(self) -> Iterator[str]:
        """On each iteration, publish the next daily partition missing from the inbox and yield its date."""
        staging_path = f"{self.inbox}/_staging/{uuid.uuid4().hex}"
        self.days.arrange(self.archive).write.partitionBy(self.days.name).parquet(
            staging_path
        )
        published_partitions = set(files.list_names(self.spark, self.inbox))
        for day_folder in files.list_names(
            self.spark, staging_path, f"{self.days.name}="
        ):
            if day_folder not in published_partitions:
                files.publish_folder(
                    self.spark,
                    f"{staging_path}/{day_folder}",
                    f"{self.inbox}/{day_folder}",
                )
                yield day_folder.partition("=")[2]


def restore_topics(
    archive_df: DataFrame, target: TopicFolder, as_of: datetime | None = None
) -> None:
    """Restore archived topics into ``target``, either in full or up to ``as_of``.

    Each partition is restored up to, but excluding, the first offset ingested at or after ``as_of``.
    Offsets are preserved, and messages already in the target are skipped.
    """
    offset = col("msg_offset")
    max_offsets_df = (
        target.read().groupBy(*PARTITION).agg(F.max(offset).alias("restored"))
    )
    missing_df = lookup_join(archive_df, max_offsets_df, PARTITION, "left").filter(
        "restored IS NULL OR msg_offset > restored"
    )
    if as_of is not None:
        cutoffs_df = (
            archive_df.filter(col("ingest_time") >= as_of)
            .groupBy(*PARTITION)
            .agg(F.min(offset).alias("unborn"))
        )
        missing_df = lookup_join(missing_df, cutoffs_df, PARTITION, "left").filter(
            "unborn IS NULL OR msg_offset < unborn"
        )
    target.log.append(
        missing_df.withColumn("source_id", lit(None)), f"restore.{uuid.uuid4().hex}"
    )
