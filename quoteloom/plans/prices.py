"""Queries that load, read and reconcile the price table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quoteloom.analytics import history
from quoteloom.maintenance.prices import compact_tick_log, merge_outcomes, merge_quotes
from quoteloom.maintenance.retention import TieredHistory
from quoteloom.plans import sql
from quoteloom.sources.prices import PriceTable
from quoteloom.sources.scratch import new_scratch_path
from quoteloom.sources.tables import read_table
from quoteloom.sources.topics import QUOTE_TOPIC, open_quarantine_log

DEFAULT_SYMBOL = "QZVRTX"


def price_table_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw quote topic into a copy of the stored prices and return the merge outcome for each key."""
    scratch_dir = new_scratch_path(spark, "merge")
    table = PriceTable(spark, f"{scratch_dir}/prices")
    table.import_prices(read_table(spark, data_dir, "stored_prices"), "stored")
    messages = read_table(spark, data_dir, "quote_topic").filter(
        col("topic") == QUOTE_TOPIC
    )
    merge_quotes(
        table, messages, open_quarantine_log(spark, f"{scratch_dir}/quarantine"), "load"
    )
    return merge_outcomes(table, "load")


PRICE_TABLE_MERGE_SQL = f"""
    SELECT stock_symbol, trade_time, coalesce(loaded.trade_price, kept.trade_price) AS trade_price,
        CASE WHEN kept.trade_time IS NULL THEN 'inserted' WHEN loaded.trade_time IS NULL THEN 'kept'
            WHEN loaded.trade_price = kept.trade_price THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM stored_prices kept FULL JOIN {sql.LAST_WRITES} loaded USING (stock_symbol, trade_time)
"""


def price_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the tick log into a price table, keeping the latest record per symbol and trade time."""
    table = PriceTable(spark, new_scratch_path(spark, "prices"))
    compact_tick_log(table, read_table(spark, data_dir, "ticks"), "ticks")
    return table.read().drop("partition_id")


PRICE_LOG_COMPACTION_SQL = f"""
    SELECT symbol AS stock_symbol, trade_time, price::FLOAT AS trade_price, ingest_time, seq FROM {sql.VALID_TICKS}
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_time ORDER BY ingest_time DESC, seq DESC) = 1
"""


def price_retention_job(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 2, 26)
) -> DataFrame:
    """Roll up trades before ``cutoff`` into hourly bars and return the union of the bars and recent trades."""
    scratch_dir = new_scratch_path(spark, "retention")
    tiered_history = TieredHistory(
        PriceTable(spark, f"{scratch_dir}/prices"), f"{scratch_dir}/bars"
    )
    tiered_history.prices.import_prices(
        read_table(spark, data_dir, "stored_prices"), "import"
    )
    tiered_history.retire(cutoff)
    return tiered_history.read()


PRICE_RETENTION_JOB_SQL = """
    WITH expired AS (
        SELECT *, if(isfinite(trade_price) AND trade_price > 0, trade_price, NULL) AS price
        FROM stored_prices WHERE trade_time < '2024-02-26'
    )
    SELECT stock_symbol, date_trunc('hour', trade_time) AS period_start, 'hour' AS tier, count(*) AS row_count,
        arg_min(price, trade_time) AS open_price, max(price) AS high_price, min(price) AS low_price,
        arg_max(price, trade_time) AS close_price
    FROM expired GROUP BY ALL
    UNION ALL
    SELECT stock_symbol, trade_time, 'trade', 1, trade_price, trade_price, trade_price, trade_price
    FROM stored_prices WHERE trade_time >= '2024-02-26'
"""


def price_history(
    spark: SparkSession, data_dir: str, symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Load the stored prices into a table clustered by symbol and time, and return one symbol's full history."""
    table = PriceTable(spark, new_scratch_path(spark, "prices"))
    table.import_prices(read_table(spark, data_dir, "stored_prices"), "stored")
    return history.price_history(table.prices(), symbol)


PRICE_HISTORY_SQL = f"""
    SELECT stock_symbol, row_number() OVER (ORDER BY trade_time) AS row_no, trade_time, trade_price
    FROM stored_prices WHERE stock_symbol = '{DEFAULT_SYMBOL}'
"""


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every update that changed a trade's price. The price table only exposes the latest value."""
    return history.price_revisions(read_table(spark, data_dir, "ticks"))


PRICE_REVISIONS_SQL = f"""
    WITH compared AS (
        SELECT *, lag(price) OVER (PARTITION BY symbol, trade_time ORDER BY ingest_time, seq) AS old_price
        FROM {sql.DISTINCT_TICKS}
    )
    SELECT seq, symbol, trade_time,
        (row_number() OVER (PARTITION BY symbol, trade_time ORDER BY ingest_time, seq))::INT AS revision_no,
        ingest_time, old_price, price AS new_price
    FROM compared WHERE price <> old_price
"""


def price_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the price table against the tick log to find missing, extra and mismatched records."""
    return history.reconcile_prices(
        read_table(spark, data_dir, "ticks"),
        read_table(spark, data_dir, "stored_prices"),
    )


PRICE_STORE_RECONCILIATION_SQL = f"""
    WITH logged AS ({PRICE_LOG_COMPACTION_SQL}),
    kept AS (
        SELECT * FROM stored_prices
        WHERE trade_time BETWEEN (SELECT min(trade_time) FROM logged) AND (SELECT max(trade_time) FROM logged)
    )
    SELECT stock_symbol AS symbol, trade_time::DATE AS trade_date,
        count(*) FILTER (logged.trade_price = kept.trade_price) AS matching_count,
        count(*) FILTER (
            logged.trade_time = kept.trade_time AND logged.trade_price IS DISTINCT FROM kept.trade_price
        ) AS differing_count,
        count(*) FILTER (kept.trade_time IS NULL) AS log_only_count,
        count(*) FILTER (logged.trade_time IS NULL) AS store_only_count
    FROM logged FULL JOIN kept USING (stock_symbol, trade_time) GROUP BY ALL
"""


def quote_history_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the tick archive, the raw topics and the unpublished responses into a single price history."""
    sources = (
        read_table(spark, data_dir, name)
        for name in ("ticks", "quote_topic", "quote_responses")
    )
    return history.merge_trade_history(*sources)


QUOTE_HISTORY_UNION_SQL = f"""
    WITH landed AS (SELECT DISTINCT poll_id, finished_at, encode(response) AS payload FROM quote_responses),
    pooled AS (
        SELECT symbol, trade_time, price, ingest_time AS seen, 'archive' AS source, 1 AS precedence
        FROM {sql.DISTINCT_TICKS}
        UNION ALL SELECT symbol, trade_time, price, ingest_time, 'topic', 2
        FROM {sql.DECODED_MESSAGES} WHERE reason IS NULL
        UNION ALL SELECT symbol, trade_time, price, finished_at, 'landing', 3
        FROM {sql.decode_quote_messages("landed")} WHERE reason IS NULL
    )
    SELECT symbol, trade_time, arg_max(price, (seen, precedence, price)) AS price,
        arg_max(source, (seen, precedence)) AS source_name, count(*) AS quote_count,
        min(seen) AS first_seen, max(seen) AS last_seen
    FROM pooled GROUP BY ALL
"""
