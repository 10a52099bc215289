"""Per-symbol trade queries: OHLC bars, returns, risk metrics, trends and downsampling."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import bars, levels, shapes, trends
from quoteloom.plans import sql
from quoteloom.sources.tables import read_table


def ohlc_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute open, high, low and close bars from polled quotes, deduplicated by trade."""
    return bars.ohlc_bars(read_table(spark, data_dir, "ticks"))


OHLC_BARS_SQL = f"""
    WITH trades AS (
        SELECT symbol, trade_time, arg_max(price, (ingest_time, seq)) AS price FROM {sql.VALID_TICKS} GROUP BY ALL
    )
    SELECT symbol, date_trunc('minute', trade_time) AS bar_start, arg_min(price, trade_time) AS open_price,
        max(price) AS high_price, min(price) AS low_price, arg_max(price, trade_time) AS close_price,
        count(*) AS trade_count
    FROM trades WHERE price > 0 GROUP BY ALL
"""


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily time-weighted average price (TWAP), which is robust to bursts of trades."""
    return bars.time_weighted_average(read_table(spark, data_dir, "stored_prices"))


TIME_WEIGHTED_AVERAGE_SQL = f"""
    WITH weighted AS (
        SELECT *, (lead(epoch_us(trade_time)) OVER history - epoch_us(trade_time)) / 1e6 AS weight
        FROM {sql.POSITIVE_PRICES} WINDOW history AS (PARTITION BY stock_symbol, trade_date ORDER BY trade_time)
    )
    SELECT stock_symbol, trade_date, count(*) AS trade_count, coalesce(sum(weight), 0) AS covered_seconds,
        coalesce(sum(price * weight) / sum(weight), max(price)) AS weighted_average, avg(price) AS plain_average
    FROM weighted GROUP BY ALL
"""


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily closes, close-to-close returns and cumulative growth since the first day."""
    return bars.daily_returns(read_table(spark, data_dir, "stored_prices"))


DAILY_RETURNS_SQL = f"""
    WITH closes AS (
        SELECT stock_symbol, trade_date, arg_max(price, trade_time) AS close_price
        FROM {sql.POSITIVE_PRICES} GROUP BY ALL
    )
    SELECT *, lag(trade_date) OVER history AS previous_date,
        close_price / lag(close_price) OVER history - 1 AS daily_return,
        close_price / first_value(close_price) OVER history AS growth
    FROM closes WINDOW history AS (PARTITION BY stock_symbol ORDER BY trade_date)
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten gainers and losers by open-to-close return."""
    return bars.top_movers(read_table(spark, data_dir, "stored_prices"))


TOP_MOVERS_SQL = f"""
    WITH moves AS (
        SELECT trade_date, stock_symbol, arg_min(price, trade_time) AS open_price,
            arg_max(price, trade_time) AS close_price, close_price / open_price AS price_ratio
        FROM {sql.POSITIVE_PRICES} GROUP BY trade_date, stock_symbol
    ),
    ranked AS (
        SELECT *, 'gainer' AS direction,
            row_number() OVER (PARTITION BY trade_date ORDER BY price_ratio DESC, stock_symbol) AS place
        FROM moves WHERE price_ratio > 1
        UNION ALL
        SELECT *, 'loser', row_number() OVER (PARTITION BY trade_date ORDER BY price_ratio, stock_symbol)
        FROM moves WHERE price_ratio < 1
    )
    SELECT trade_date, direction, place::INT AS mover_rank, stock_symbol, open_price, close_price, price_ratio
    FROM ranked WHERE place <= 10
"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from one-minute closing prices."""
    return bars.realized_volatility(read_table(spark, data_dir, "stored_prices"))


REALIZED_VOLATILITY_SQL = f"""
    WITH moves AS (
        SELECT *, ln(price / lag(price) OVER (PARTITION BY stock_symbol, trade_date ORDER BY minute_start)) AS r
        FROM {sql.MINUTE_CLOSES}
    )
    SELECT stock_symbol, trade_date, count(r) AS return_count, sqrt(sum(r * r)) AS volatility,
        max(abs(r)) AS largest_move
    FROM moves GROUP BY ALL
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown and its recovery time."""
    return bars.max_drawdown(read_table(spark, data_dir, "stored_prices"))


MAX_DRAWDOWN_SQL = f"""
    WITH prices AS (
        SELECT *, max(price) OVER (PARTITION BY stock_symbol ORDER BY trade_time) AS peak FROM {sql.POSITIVE_PRICES}
    ),
    troughs AS (
        SELECT * FROM prices QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY price / peak, trade_time) = 1
    )
    SELECT stock_symbol, 1 - t.price / t.peak AS drawdown, min(p.trade_time) FILTER (p.price = t.peak) AS peak_time,
        t.peak AS peak_price, t.trade_time AS trough_time, t.price AS trough_price,
        min(p.trade_time) FILTER (t.price < t.peak AND p.trade_time > t.trade_time AND p.price >= t.peak)
            AS recovery_time
    FROM troughs t JOIN prices p USING (stock_symbol) GROUP BY ALL
"""


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trend changes by finding the minutes when a symbol's fast and slow moving averages cross."""
    return trends.moving_average_crossovers(
        read_table(spark, data_dir, "stored_prices")
    )


MOVING_AVERAGE_CROSSOVERS_SQL = f"""
    WITH averages AS (
        SELECT *, avg(price) OVER (history ROWS 4 PRECEDING) AS fast_average,
            avg(price) OVER (history ROWS 19 PRECEDING) AS slow_average
        FROM {sql.MINUTE_CLOSES} WINDOW history AS (PARTITION BY stock_symbol ORDER BY minute_start)
        QUALIFY row_number() OVER history >= 20
    )
    SELECT stock_symbol, minute_start, if(fast_average > slow_average, 'up', 'down') AS direction,
        fast_average, slow_average
    FROM averages WHERE abs(fast_average - slow_average) > 1e-9 * slow_average
    QUALIFY direction <> lag(direction) OVER (PARTITION BY stock_symbol ORDER BY minute_start)
"""


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each symbol's full price history to at most 100 points, preserving highs and lows."""
    return shapes.downsample(read_table(spark, data_dir, "stored_prices"))


CHART_DOWNSAMPLE_SQL = f"""
    WITH prices AS (SELECT *, epoch_us(trade_time) AS t FROM {sql.POSITIVE_PRICES}),
    bucketed AS (
        SELECT stock_symbol, trade_time,
            (25 * (t - min(t) OVER history) // (max(t) OVER history - min(t) OVER history + 1))::INT AS bucket_no, price
        FROM prices WINDOW history AS (PARTITION BY stock_symbol)
    )
    SELECT * FROM bucketed WINDOW bucket AS (PARTITION BY stock_symbol, bucket_no)
    QUALIFY 1 IN (
        row_number() OVER (bucket ORDER BY trade_time), row_number() OVER (bucket ORDER BY trade_time DESC),
        row_number() OVER (bucket ORDER BY price, trade_time),
        row_number() OVER (bucket ORDER BY price DESC, trade_time)
    )
"""


def series_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each day's price series to the turning points that approximate it within a 0.5% tolerance."""
    return shapes.simplify(read_table(spark, data_dir, "stored_prices"))


def price_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each symbol's history into periods with distinct price levels."""
    return levels.price_level_shifts(read_table(spark, data_dir, "stored_prices"))
