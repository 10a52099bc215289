"""Queries that aggregate and smooth ticks over ingestion-time windows."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import summaries, trends
from quoteloom.functions.times import utc_date
from quoteloom.plans import sql
from quoteloom.sources.scratch import new_scratch_path
from quoteloom.sources.tables import read_table, save_table


def window_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, average, min, max and mean trade time per symbol and five-second window."""
    return summaries.window_price_stats(read_table(spark, data_dir, "ticks"))


WINDOW_PRICE_STATS_SQL = f"""
    SELECT symbol, {sql.WINDOW_END} AS window_end, count(*) AS tick_count, sum(price) AS price_sum,
        avg(price) AS average, min(price) AS min_price, max(price) AS max_price,
        to_timestamp(floor(avg(floor(epoch(trade_time))))) AS snapshot_time
    FROM {sql.VALID_TICKS} GROUP BY ALL
"""


def summary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write price summaries per minute, hour and day to a table partitioned by grain and date."""
    rollup = summaries.summary_rollup(read_table(spark, data_dir, "ticks"))
    dated_rollup = rollup.withColumn("period_date", utc_date("period_start"))
    return save_table(
        dated_rollup, new_scratch_path(spark, "rollup"), "grain", "period_date"
    ).drop("period_date")


SUMMARY_ROLLUP_SQL = f"""
    SELECT symbol, grain, date_trunc(grain, ingest_time) AS period_start, count(*) AS tick_count,
        count(DISTINCT {sql.WINDOW_END}) AS window_count, avg(price) AS average,
        min(price) AS min_price, max(price) AS max_price
    FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM {sql.VALID_TICKS}) GROUP BY ALL
"""


def summary_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's averages to five-second intervals, forward-filling short gaps."""
    return summaries.gap_filled_averages(read_table(spark, data_dir, "ticks"))


SUMMARY_GAP_FILL_SQL = f"""
    WITH spaced AS (
        SELECT *, date_diff('second', window_end, lead(window_end) OVER history) // 5 AS distance
        FROM {sql.WINDOW_AVERAGES} WINDOW history AS (PARTITION BY symbol ORDER BY window_end)
    )
    SELECT symbol, window_end + to_seconds(5 * age) AS window_end, average, if(age = 0, tick_count, 0) AS tick_count,
        age::INT AS age_windows
    FROM (SELECT *, unnest(range(least(coalesce(distance, 1), 13))) AS age FROM spaced)
"""


def repeated_poll_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the average over all polls with the average over deduplicated trades."""
    return summaries.repeated_poll_bias(read_table(spark, data_dir, "ticks"))


REPEATED_POLL_BIAS_SQL = f"""
    WITH polls AS (
        SELECT *, date_trunc('hour', ingest_time) AS hour_start,
            row_number() OVER (PARTITION BY symbol, hour_start, trade_time ORDER BY ingest_time DESC, seq DESC) AS n
        FROM {sql.VALID_TICKS}
    )
    SELECT symbol, hour_start, count(*) AS poll_count, avg(price) AS poll_average,
        count(*) FILTER (n = 1) AS trade_count, avg(price) FILTER (n = 1) AS trade_average, max(n) AS most_repeats
    FROM polls GROUP BY ALL
"""


def mixed_window_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each window's average across all symbols with that of its first symbol, which labels the window."""
    return summaries.mixed_window_bias(read_table(spark, data_dir, "ticks"))


MIXED_WINDOW_BIAS_SQL = f"""
    WITH labelled AS (
        SELECT *, {sql.WINDOW_END} AS window_end, arg_min(symbol, seq) OVER (PARTITION BY window_end) AS first_symbol
        FROM {sql.VALID_TICKS}
    )
    SELECT window_end, count(DISTINCT symbol) AS symbol_count, first_symbol AS symbol,
        avg(price) FILTER (symbol = first_symbol) AS own_average, avg(price) AS mixed_average,
        mixed_average - own_average AS bias
    FROM labelled GROUP BY window_end, first_symbol
"""


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 100-point moving average and Bollinger bands over each symbol's window averages."""
    return trends.moving_average_bands(read_table(spark, data_dir, "ticks"))


MOVING_AVERAGE_BANDS_SQL = f"""
    SELECT symbol, window_end, average, (count(*) OVER frame)::INT AS frame_size,
        avg(average) OVER frame AS moving_average,
        avg(average) OVER frame + 2 * stddev_pop(average) OVER frame AS upper_band,
        avg(average) OVER frame - 2 * stddev_pop(average) OVER frame AS lower_band
    FROM {sql.WINDOW_AVERAGES} WINDOW frame AS (PARTITION BY symbol ORDER BY window_end ROWS 99 PRECEDING)
"""


def exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each symbol's five-second averages with fast and slow exponential moving averages."""
    return trends.exponential_average(read_table(spark, data_dir, "ticks"))
