"""Bars, closing prices, returns and risk metrics, computed by trade time over deduplicated trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    first,
    lag,
    lead,
    least,
    lit,
    ln,
    max_by,
    min_by,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from quoteloom.functions.ticks import last_by_arrival, positive_prices, valid_ticks
from quoteloom.functions.times import (
    DAY,
    MINUTE,
    period_start,
    seconds_between,
    time_slot,
    utc_date,
)
from quoteloom.operators.groups import top_n
from quoteloom.operators.scan import max_before, scan


def deduplicate_trades(ticks: DataFrame) -> DataFrame:
    """Return one row per symbol and trade time, with the ``price`` of the last valid tick to arrive."""
    return (
        valid_ticks(ticks)
        .groupBy("trade_time", "symbol")
        .agg(last_by_arrival("price").alias("price"))
    )


def ohlc_bars(ticks: DataFrame, interval_seconds: int = MINUTE) -> DataFrame:
    """Aggregate trades with a positive price into OHLC bars per symbol and interval."""
    trades = deduplicate_trades(ticks).filter(col("price") > 0)
    return trades.groupBy(
        "symbol", period_start("trade_time", interval_seconds).alias("bar_start")
    ).agg(
        min_by("price", "trade_time").alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", "trade_time").alias("close_price"),
        count("*").alias("trade_count"),
    )


def minute_closes(stored_prices: DataFrame) -> DataFrame:
    """Return each symbol's closing ``price`` for every minute in which it traded."""
    minute = period_start("trade_time", MINUTE).alias("minute_start")
    close = max_by("price", "trade_time").alias("price")
    return positive_prices(stored_prices).groupBy("stock_symbol", minute).agg(close)


def daily_bars(stored_prices: DataFrame) -> DataFrame:
    """Return the open and close price per symbol and trade date."""
    daily_groups = positive_prices(stored_prices).groupBy(
        "stock_symbol", utc_date("trade_time").alias("trade_date")
    )
    return daily_groups.agg(
        min_by("price", "trade_time").alias("open_price"),
        max_by("price", "trade_time").alias("close_price"),
    )


def daily_returns(stored_prices: DataFrame) -> DataFrame:
    """Compute daily closes, close-to-close returns and cumulative growth since the first close."""
    # The data is already aggregated to one row per symbol and date, so window partitions stay small.
    symbol_window = Window.partitionBy("stock_symbol").orderBy("trade_date")
    close = col("close_price")
    return daily_bars(stored_prices).select(
        "stock_symbol",
        "trade_date",
        close,
        lag("trade_date").over(symbol_window).alias("previous_date"),
        (close / lag(close).over(symbol_window) - 1).alias("daily_return"),
        (close / first(close).over(symbol_window)).alias("growth"),
    )


def top_movers(stored_prices: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` gainers and losers per date, ranked by open-to-close return."""
    ratio = col("price_ratio")
    movers = (
        daily_bars(stored_prices)
        .withColumn("price_ratio", col("close_price") / col("open_price"))
        .filter(ratio != 1)
        .withColumn("direction", when(ratio > 1, "gainer").otherwise("loser"))
    )
    rank_order = [when(ratio > 1, -ratio).otherwise(ratio), col("stock_symbol")]
    ranked = top_n(
        movers,
        ["trade_date", "direction"],
        rank_order,
        n,
        "mover_rank",
        salt="stock_symbol",
    )
    return ranked.select(
        "trade_date",
        "direction",
        "mover_rank",
        "stock_symbol",
        "open_price",
        "close_price",
        ratio,
    )


def time_weighted_average(stored_prices: DataFrame) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), weighting each price by the time to the next trade."""
    # The table's key allows at most one row per symbol per second, which bounds the window partition size.
    daily_window = Window.partitionBy("stock_symbol", "trade_date").orderBy(
        "trade_time"
    )
    weighted = (
        positive_prices(stored_prices)
        .withColumn("trade_date", utc_date("trade_time"))
        .withColumn(
            "weight",
            seconds_between("trade_time", lead("trade_time").over(daily_window)),
        )
    )
    covered_seconds = seconds_between(F.min("trade_time"), F.max("trade_time"))
    weighted_mean = try_divide(F.sum(col("price") * col("weight")), covered_seconds)
    return weighted.groupBy("stock_symbol", "trade_date").agg(
        count("*").alias("trade_count"),
        covered_seconds.alias("covered_seconds"),
        coalesce(weighted_mean, avg("price")).alias("weighted_average"),
        avg("price").alias("plain_average"),
    )


def minute_returns(stored_prices: DataFrame) -> DataFrame:
    """Return minute closes with their close-to-close ``log_return``, which is null for each day's first close."""
    daily_window = Window.partitionBy("stock_symbol", "trade_date").orderBy(
        "minute_start"
    )
    closes = minute_closes(stored_prices).withColumn(
        "trade_date", utc_date("minute_start")
    )
    return closes.withColumn(
        "log_return", ln(col("price") / lag("price").over(daily_window))
    )


def realized_volatility(stored_prices: DataFrame) -> DataFrame:
    """Compute the root sum of squares and the maximum absolute value of minute log returns per symbol and date."""
    log_return = col("log_return")
    daily_groups = minute_returns(stored_prices).groupBy("stock_symbol", "trade_date")
    return daily_groups.agg(
        count(log_return).alias("return_count"),
        sqrt(F.sum(log_return * log_return)).alias("volatility"),
        F.max(F.abs(log_return)).alias("largest_move"),
    )


def max_drawdown(stored_prices: DataFrame) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown and its recovery time.

    A drawdown episode starts after a row at the running maximum and ends with the next such row,
    inclusive. Each episode contains its own trough and recovery, so one ordered scan finds both.
    """
    price, time = col("price"), col("trade_time")
    peak_candidate = struct(price, (-unix_micros(time)).alias("earliness"), time)
    with_peaks = scan(
        positive_prices(stored_prices),
        ["stock_symbol"],
        order=[time],
        block=time_slot(time, DAY),
        peak=max_before(peak_candidate),
        visit=max_before(struct(price, time)),
    ).withColumn("peak", coalesce("peak", peak_candidate))

    peak_price = col("peak.price")
    ratio = least(price / peak_price, lit(1.0)).alias("ratio")
    episodes = with_peaks.groupBy("stock_symbol", "visit", "peak").agg(
        F.min(struct(ratio, time, price)).alias("trough"),
        F.min(when(price >= peak_price, time)).alias("recovery_time"),
    )
    max_drawdowns = episodes.groupBy("stock_symbol").agg(
        F.min(struct("trough", "peak", "recovery_time")).alias("worst")
    )
    return max_drawdowns.select(
        "stock_symbol",
        (1 - col("worst.trough.ratio")).alias("drawdown"),
        col("worst.peak.trade_time").alias("peak_time"),
        col("worst.peak.price").alias("peak_price"),
        col("worst.trough.trade_time").alias("trough_time"),
        col("worst.trough.price").alias("trough_price"),
        when(col("worst.trough.ratio") < 1, col("worst.recovery_time")).alias(
            "recovery_time"
        ),
    )
