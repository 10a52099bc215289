"""Reprocessing of quarantined messages back into a raw topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from quoteloom.functions.mending import with_repaired_payloads
from quoteloom.functions.quotes import decode_quotes, rejected_messages
from quoteloom.sources.log import CommitLog
from quoteloom.sources.scratch import cached
from quoteloom.sources.topics import OFFSETS_SCHEMA, Topics, open_quarantine_log
from quoteloom.streaming.job import StreamJob

OUTCOMES_SCHEMA = f"{OFFSETS_SCHEMA}, old_reason STRING, new_reason STRING, symbol STRING, price DOUBLE, trade_time TIMESTAMP"


class RecoveryJob(StreamJob):
    """Repairs quarantined messages and republishes each valid one once, with its original timestamp.

    The rest go to the job's ``quarantine`` with their original payloads. ``outcomes`` records every result.
    """

    def __init__(
        self, source: CommitLog, target: Topics, target_topic: str, folder: str
    ):
        repaired = with_repaired_payloads(
            source.stream().withColumnRenamed("reason", "old_reason"), "mended"
        )
        super().__init__(decode_quotes(repaired, payload="mended"), folder)
        self.target = target
        self.target_topic = target_topic
        self.quarantine = open_quarantine_log(self.spark, f"{folder}/quarantine")
        self.outcomes = CommitLog(self.spark, f"{folder}/outcomes", OUTCOMES_SCHEMA)

    def process(self, batch: DataFrame, label: str) -> None:
        is_valid = col("reason").isNull()
        with cached(batch):
            recovered = batch.filter(is_valid).withColumns(
                {
                    "topic": lit(self.target_topic),
                    "payload": col("mended"),
                    "source_id": col("msg_offset"),
                }
            )
            self.target.publish(recovered, label)
            self.quarantine.append(rejected_messages(batch), label)
            quote_cols = {
                name: when(is_valid, col(name))
                for name in ("symbol", "price", "trade_time")
            }
            self.outcomes.append(
                batch.withColumns({"new_reason": col("reason"), **quote_cols}), label
            )
