"""Validation filters for ticks and stored prices, and tick arrival ordering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from quoteloom.functions.columns import ColumnOrName, is_finite

ARRIVAL_ORDER = ("ingest_time", "seq")


def last_by_arrival(value: ColumnOrName) -> Column:
    """Return an aggregate expression that selects ``value`` from the latest row by arrival order."""
    return max_by(value, struct(*ARRIVAL_ORDER))


def valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return ticks with a symbol, a finite price and a trade time. Zero and negative prices are valid."""
    return ticks.filter(
        (col("symbol") != "") & is_finite("price") & col("trade_time").isNotNull()
    )


def positive_ticks(ticks: DataFrame) -> DataFrame:
    """Return valid ticks with a positive price, which is safe to use in ratios."""
    return valid_ticks(ticks).filter(col("price") > 0)


def positive_prices(stored_prices: DataFrame) -> DataFrame:
    """Return price table rows with a finite positive price, cast to a double column named ``price``."""
    valid_prices = stored_prices.filter(
        (col("trade_price") > 0) & is_finite("trade_price")
    )
    return valid_prices.select(
        "stock_symbol", "trade_time", col("trade_price").cast("double").alias("price")
    )
