"""Aggregate a raw quote topic into a topic of average prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    lit,
    struct,
    unix_seconds,
)

from quoteloom.functions.summaries import decode_summaries, encode_summary
from quoteloom.functions.times import WINDOW_SECONDS, format_wire_time, window_end
from quoteloom.sources.keyed import KeyedTable
from quoteloom.sources.log import CommitLog, label_of
from quoteloom.sources.scratch import cached
from quoteloom.sources.topics import Topics, get_latest_per_key
from quoteloom.streaming.job import QuoteConsumer

# `scope` is the symbol, or empty when averaging all symbols. `first` supplies the summary's symbol and trade time.
WINDOW = ("sample_time", "scope")
TOTALS_SCHEMA = (
    "sample_time TIMESTAMP, scope STRING, record_count BIGINT, price_sum DOUBLE, "
    "first STRUCT<partition_id: INT, msg_offset: BIGINT, symbol: STRING, trade_time: TIMESTAMP>"
)

_FLUSHING, _FLUSHED = ".flushing", ".flushed"


class SummaryJob(QuoteConsumer):
    """Publishes the average price for each ingest-time window, per symbol or across all symbols.

    A window is published once, when ingest time advances ``wait_seconds`` past its end. Until then it
    is buffered in the ``held`` table, which is flushed when a catch-up run ends or the topic goes idle.

    Late quotes are never dropped. Window ``totals`` are stored in a table instead of streaming state,
    and a quote for an already published window emits a corrected summary with the same message key.
    The latest message per key is therefore independent of micro-batch boundaries.
    """

    def __init__(
        self,
        source: Topics,
        topic: str,
        target: Topics,
        target_topic: str,
        folder: str,
        window_seconds: int = WINDOW_SECONDS,
        by_symbol: bool = True,
        wait_seconds: int = 0,
    ):
        super().__init__(source.stream(topic), folder)
        self.target = target
        self.target_topic = target_topic
        self.window_seconds = window_seconds
        self.by_symbol = by_symbol
        self.wait_seconds = wait_seconds
        self.totals = KeyedTable.in_time(
            self.spark, f"{folder}/totals", TOTALS_SCHEMA, WINDOW, "sample_time"
        )
        self.held = CommitLog(self.spark, f"{folder}/held", TOTALS_SCHEMA)

    def process_quotes(self, quotes: DataFrame, label: str) -> None:
        if self._last_held().endswith(_FLUSHING):
            self.flush()
        # `held` is committed last, so a batch replayed before that commit repeats the same publish/buffer split.
        if self.held.is_done(label):
            return
        batch_totals = _aggregate_quotes(
            quotes, window_end("ingest_time", self.window_seconds), self.by_symbol
        )
        self.totals.fold(batch_totals, _merge_totals, label)
        updated_totals = self.totals.written(label)
        pending_totals = updated_totals.unionByName(
            self.held.read(self._last_held()).join(
                updated_totals, list(WINDOW), "left_anti"
            )
        )
        (max_window_end,) = updated_totals.agg(
            unix_seconds(F.max("sample_time"))
        ).first()
        is_due = (
            lit(False)
            if max_window_end is None
            else unix_seconds("sample_time") + self.wait_seconds < max_window_end
        )
        self.target.publish(
            _build_summary_messages(pending_totals.filter(is_due), self.target_topic),
            label,
        )
        self.held.append(pending_totals.filter(~is_due), label)

    def flush(self) -> None:
        """Publish the buffered windows. Start and end markers let a restart complete the flush exactly once."""
        batch_label = self._last_held().removesuffix(_FLUSHING)
        # The labels differ after a flush, or while a partially committed batch needs the buffer unchanged for replay.
        if [batch_label] == [
            label_of(commit) for commit in self.totals.log.commits(-1)
        ]:
            self.held.mark(batch_label + _FLUSHING)
            self.target.publish(
                _build_summary_messages(self.held.read(batch_label), self.target_topic),
                batch_label + _FLUSHED,
            )
            self.held.mark(batch_label + _FLUSHED)

    def published(self, with_counts: bool = False) -> DataFrame:
        """Return the latest summary per key in the target topic, optionally with its ``record_count``."""
        summaries = decode_summaries(
            get_latest_per_key(self.target.read(self.target_topic))
        )
        if with_counts:
            summaries = summaries.join(
                self.totals.read().select(_message_key(), "record_count"), "msg_key"
            )
        return summaries.drop("msg_key")

    def _last_held(self) -> str:
        """Return the label of the latest ``held`` commit, which contains all buffered windows."""
        self.held.recover()
        return "".join(map(label_of, self.held.commits(-1)))


class LiveSummaryJob(QuoteConsumer):
    """Publishes the average price of each micro-batch, timestamped with the batch's processing time.

    Use this for topics with unreliable timestamps. The batch time is stored in the checkpoint,
    so a replayed batch gets the same timestamp.
    """

    def __init__(
        self,
        source: Topics,
        topic: str,
        target: Topics,
        target_topic: str,
        folder: str,
        by_symbol: bool = True,
    ):
        super().__init__(
            source.stream(topic).withColumn("batch_time", current_timestamp()), folder
        )
        self.target = target
        self.target_topic = target_topic
        self.by_symbol = by_symbol

    def process_quotes(self, quotes: DataFrame, label: str) -> None:
        with cached(
            _aggregate_quotes(quotes, col("batch_time"), self.by_symbol)
        ) as totals:
            self.target.publish(
                _build_summary_messages(totals, self.target_topic), label
            )

    def published(self) -> DataFrame:
        """Return all summaries in the target topic."""
        return decode_summaries(self.target.read(self.target_topic)).drop("msg_key")


def _aggregate_quotes(
    quotes: DataFrame, sample_time: Column, by_symbol: bool
) -> DataFrame:
    return _merge_totals(
        quotes.select(
            sample_time.alias("sample_time"),
            (col("symbol") if by_symbol else lit("")).alias("scope"),
            lit(1).alias("record_count"),
            col("price").alias("price_sum"),
            struct("partition_id", "msg_offset", "symbol", "trade_time").alias("first"),
        )
    )


def _merge_totals(totals: DataFrame) -> DataFrame:
    agg_funcs = {"record_count": F.sum, "price_sum": F.sum, "first": F.min}
    return totals.groupBy(*WINDOW).agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )


def _message_key() -> Column:
    return (
        concat(format_wire_time("sample_time"), lit("/"), "scope")
        .cast("binary")
        .alias("msg_key")
    )


def _build_summary_messages(totals: DataFrame, topic: str) -> DataFrame:
    avg_price = col("price_sum") / col("record_count")
    return totals.select(
        lit(topic).alias("topic"),
        col("sample_time").alias("ingest_time"),
        _message_key(),
        encode_summary(
            "first.symbol", "first.trade_time", "sample_time", avg_price
        ).alias("payload"),
    )
