"""Data quality and health queries for producers, quotes and channels."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import health, outliers
from quoteloom.plans import sql
from quoteloom.sources.tables import read_table


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each producer's failed, slow and skipped polls against its one-second polling interval."""
    return health.poll_health(read_table(spark, data_dir, "quote_responses"))


POLL_HEALTH_SQL = """
    WITH polls AS (
        SELECT *, (epoch_us(finished_at) - epoch_us(polled_at)) / 1e3 AS millis,
            (epoch_us(polled_at) - lag(epoch_us(polled_at)) OVER schedule) / 1e6 AS gap
        FROM (SELECT DISTINCT * FROM quote_responses)
        WINDOW schedule AS (PARTITION BY producer_id, symbol ORDER BY polled_at)
    )
    SELECT producer_id, symbol, count(*) AS poll_count, count(*) FILTER (coalesce(response, '') = '') AS failed_count,
        count(*) FILTER (millis > 1000) AS slow_count, sum(greatest(floor(gap + 0.5) - 1, 0))::BIGINT AS skipped_polls,
        avg(millis) AS mean_millis, max(millis) AS max_millis
    FROM polls GROUP BY ALL
"""


def quote_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure quote age at ingestion and count out-of-order trade times, per symbol and day."""
    return health.quote_staleness(read_table(spark, data_dir, "ticks"))


QUOTE_STALENESS_SQL = f"""
    WITH aged AS (
        SELECT *, ingest_time::DATE AS ingest_date, (epoch_us(ingest_time) - epoch_us(trade_time)) / 1e6 AS age,
            max(trade_time) OVER (PARTITION BY symbol, ingest_date ORDER BY ingest_time, seq) AS newest
        FROM {sql.DISTINCT_TICKS}
    )
    SELECT symbol, ingest_date, count(*) AS tick_count, list(age ORDER BY age)[(count(*) + 1) // 2] AS median_age,
        list(age ORDER BY age)[(95 * count(*) + 99) // 100] AS p95_age, max(age) AS max_age,
        count(*) FILTER (age > 60) AS stale_count, count(*) FILTER (age < 0) AS future_count,
        count(*) FILTER (trade_time < newest) AS backward_count
    FROM aged GROUP BY ALL
"""


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outlier prices that pass validation but are far from the symbol's median for that minute."""
    return outliers.price_spikes(read_table(spark, data_dir, "ticks"))


PRICE_SPIKES_SQL = f"""
    WITH centred AS (
        SELECT *, quantile_disc(price, 0.5) OVER same_minute AS median_price FROM {sql.DISTINCT_TICKS}
        WINDOW same_minute AS (PARTITION BY symbol, date_trunc('minute', ingest_time))
    )
    SELECT seq, symbol, ingest_time, price, median_price,
        quantile_disc(abs(price - median_price), 0.5) OVER same_minute AS median_deviation
    FROM centred WINDOW same_minute AS (PARTITION BY symbol, date_trunc('minute', ingest_time))
    QUALIFY count(*) OVER same_minute >= 5
        AND abs(price - median_price) > greatest(10 * median_deviation, 5e-2 * abs(median_price))
"""


def clipped_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute robust hourly average prices by iteratively removing outliers."""
    return outliers.clipped_average(read_table(spark, data_dir, "ticks"))


def channel_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed, duplicate, out-of-order and delayed summaries each channel delivers to the charts."""
    return health.channel_delivery_audit(
        read_table(spark, data_dir, "channel_messages")
    )


CHANNEL_DELIVERY_AUDIT_SQL = f"""
    WITH points AS (
        SELECT seq, symbol, x, (epoch_us(ingest_time) - epoch_us(x)) / 1e6 AS delay,
            x < lag(x) OVER (PARTITION BY channel, symbol ORDER BY ingest_time, seq) AS is_backward
        FROM {sql.POINTS}
    )
    SELECT channel, count(*) AS message_count, count(*) - count(x) AS unreadable_count,
        count(x) - count(DISTINCT (symbol, x)) FILTER (x IS NOT NULL) AS duplicate_count,
        count(*) FILTER (is_backward) AS backward_count, count(*) FILTER (delay > 5) AS delayed_count,
        max(delay) AS max_delay_seconds
    FROM channel_messages LEFT JOIN points USING (seq) GROUP BY ALL
"""
