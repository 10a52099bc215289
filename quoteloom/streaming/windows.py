"""Maintain windowed price aggregates from a stream of ticks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, window

from quoteloom.analytics.summaries import average, rollup_aggregates, sliding_totals
from quoteloom.functions.ticks import valid_ticks
from quoteloom.functions.times import MINUTE, WINDOW_SECONDS
from quoteloom.sources.keyed import KeyedTable
from quoteloom.sources.log import CommitLog, Partitioning
from quoteloom.streaming.job import StreamJob

WINDOW = ("symbol", "window_end")
CLOSED_WINDOWS_SCHEMA = (
    "symbol STRING, window_end TIMESTAMP, tick_count BIGINT, average DOUBLE"
)
SLIDING_WINDOWS_SCHEMA = "symbol STRING, window_end TIMESTAMP, tick_count BIGINT, price_sum DOUBLE, min_price DOUBLE, max_price DOUBLE"


class ClosedWindowJob(StreamJob):
    """Appends each window's final average to ``windows`` once, after waiting ``wait_seconds`` for late ticks.

    The watermark bounds the state: closed windows are evicted and later ticks for them are dropped.
    """

    def __init__(
        self,
        ticks: DataFrame,
        folder: str,
        window_seconds: int = WINDOW_SECONDS,
        wait_seconds: int = 10,
    ):
        window_averages = (
            valid_ticks(ticks)
            .withWatermark("ingest_time", f"{wait_seconds} seconds")
            .groupBy("symbol", window("ingest_time", f"{window_seconds} seconds"))
            .agg(count("*").alias("tick_count"), avg("price").alias("average"))
        )
        super().__init__(
            window_averages.withColumn("window_end", col("window.end")).drop("window"),
            folder,
        )
        partitioning = Partitioning.by_date("window_date", "window_end")
        self.windows = CommitLog(
            self.spark, f"{folder}/windows", CLOSED_WINDOWS_SCHEMA, partitioning
        )

    def process(self, batch: DataFrame, label: str) -> None:
        if self.windows.is_done(label):
            # Force evaluation even on replay: the aggregation only commits its state when its output is consumed.
            batch.count()
        else:
            self.windows.append(batch, label)


class SlidingAverageJob(StreamJob):
    """Maintains sliding-window aggregates per symbol in ``windows``. Late ticks are never dropped."""

    def __init__(
        self,
        ticks: DataFrame,
        folder: str,
        length_seconds: int = MINUTE,
        step_seconds: int = WINDOW_SECONDS,
    ):
        super().__init__(ticks.drop("seq"), folder)
        self.length_seconds = length_seconds
        self.step_seconds = step_seconds
        self.windows = KeyedTable.in_time(
            self.spark,
            f"{folder}/windows",
            SLIDING_WINDOWS_SCHEMA,
            WINDOW,
            "window_end",
        )

    def process(self, batch: DataFrame, label: str) -> None:
        batch_totals = sliding_totals(batch, self.length_seconds, self.step_seconds)
        self.windows.fold(
            batch_totals,
            lambda df: df.groupBy(*WINDOW).agg(*rollup_aggregates()),
            label,
        )

    def averages(self) -> DataFrame:
        return self.windows.read().select(
            *WINDOW, "tick_count", average(), "min_price", "max_price"
        )
