"""Price table retention: downsample old trades to hourly bars to limit table growth."""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from quoteloom.functions.columns import is_finite
from quoteloom.functions.times import HOUR, period_start
from quoteloom.sources.keyed import KeyedTable
from quoteloom.sources.log import Partitioning, label_of
from quoteloom.sources.prices import PriceTable

BAR_KEY = ("stock_symbol", "period_start")

# The first and last trades keep their timestamps so late-arriving trades can still be merged into a bar.
BARS_SCHEMA = (
    "stock_symbol STRING, period_start TIMESTAMP, row_count BIGINT, first STRUCT<time: TIMESTAMP, price: FLOAT>, "
    "last STRUCT<time: TIMESTAMP, price: FLOAT>, high_price FLOAT, low_price FLOAT"
)


class TieredHistory:
    """A price table paired with a ``bars`` table that holds hourly rollups of its expired dates.

    ``retire`` makes two commits: it writes the bars, then deletes the trades. If a run fails between
    them, the next run starts with the pending delete. That must happen before any other write to the
    price table.
    """

    def __init__(self, prices: PriceTable, bars_path: str):
        self.prices = prices
        partitioning = Partitioning.by_date("trade_date", "period_start")
        self.bars = KeyedTable(
            prices.log.spark, bars_path, BARS_SCHEMA, BAR_KEY, partitioning
        )

    def retire(self, cutoff: date) -> None:
        """Replace trades on UTC dates before ``cutoff`` with hourly bars. Later partitions are not read."""
        self._delete_summarized()
        if expired_dates := [
            day for day in self.prices.partition_values() if day < cutoff.isoformat()
        ]:
            price = when(
                (col("trade_price") > 0) & is_finite("trade_price"), col("trade_price")
            )
            trade = when(
                price.isNotNull(),
                struct(col("trade_time").alias("time"), price.alias("price")),
            )
            per_trade_bars = self.prices.read(expired_dates).select(
                "stock_symbol",
                period_start("trade_time", HOUR),
                lit(1),
                trade,
                trade,
                price,
                price,
            )
            self.bars.fold(
                _merge(per_trade_bars.toDF(*self.bars.columns)),
                _merge,
                f"retire.{uuid.uuid4().hex}",
            )
            self._delete_summarized()

    def read(self) -> DataFrame:
        """Return the union of the hourly bars (``tier`` hour) and the retained trades (``tier`` trade)."""
        bars = self.bars.read().select(
            *BAR_KEY,
            lit("hour").alias("tier"),
            "row_count",
            col("first.price").alias("open_price"),
            "high_price",
            "low_price",
            col("last.price").alias("close_price"),
        )
        trades = self.prices.prices().select(
            "stock_symbol", "trade_time", lit("trade"), lit(1), *["trade_price"] * 4
        )
        return bars.union(trades)

    def _delete_summarized(self) -> None:
        """Drop the price partitions covered by the latest bars commit, unless already dropped."""
        self.bars.log.recover()
        for commit in self.bars.log.commits(-1):
            self.prices.drop_partitions(
                self.bars.log.partitions(commit), label_of(commit)
            )


def _merge(bars: DataFrame) -> DataFrame:
    agg_funcs = {
        "row_count": F.sum,
        "first": F.min,
        "last": F.max,
        "high_price": F.max,
        "low_price": F.min,
    }
    return bars.groupBy(*BAR_KEY).agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )
