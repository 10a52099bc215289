"""Streaming ticker board with each symbol's latest price and daily price range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from quoteloom.functions.ticks import ARRIVAL_ORDER, valid_ticks
from quoteloom.functions.times import utc_date
from quoteloom.sources.keyed import KeyedTable, KeyOrder
from quoteloom.streaming.job import StreamJob

BOARD_SCHEMA = (
    "symbol STRING, last STRUCT<trade_time: TIMESTAMP, ingest_time: TIMESTAMP, seq: BIGINT, price: DOUBLE>, "
    "day_low DOUBLE, day_high DOUBLE, day_tick_count BIGINT"
)


class TickerBoardJob(StreamJob):
    """Upserts changed symbols into ``board``, which has one row per symbol and is the job's only state.

    A stale quote never overwrites a newer trade, but a revision of the same trade does overwrite it.
    """

    def __init__(self, ticks: DataFrame, folder: str):
        entries = valid_ticks(ticks).select(
            "symbol",
            struct("trade_time", *ARRIVAL_ORDER, "price").alias("last"),
            col("price").alias("day_low"),
            col("price").alias("day_high"),
            lit(1).alias("day_tick_count"),
        )
        super().__init__(entries, folder)
        self.board = KeyedTable(
            self.spark,
            f"{folder}/board",
            BOARD_SCHEMA,
            ["symbol"],
            order=KeyOrder.by_hash("symbol"),
        )

    def process(self, batch: DataFrame, label: str) -> None:
        self.board.fold(_aggregate_latest_day(batch), _aggregate_latest_day, label)

    def quotes(self) -> DataFrame:
        return self.board.read().select(
            "symbol",
            col("last.price").alias("last_price"),
            col("last.trade_time").alias("last_trade_time"),
            "day_low",
            "day_high",
            "day_tick_count",
        )


def _aggregate_latest_day(entries: DataFrame) -> DataFrame:
    agg_funcs = {
        "last": F.max,
        "day_low": F.min,
        "day_high": F.max,
        "day_tick_count": F.sum,
    }
    daily_stats = entries.groupBy("symbol", utc_date("last.trade_time")).agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )
    return (
        daily_stats.groupBy("symbol")
        .agg(F.max(struct(*agg_funcs)).alias("day"))
        .select("symbol", "day.*")
    )
