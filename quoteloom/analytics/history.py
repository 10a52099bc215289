"""Query, rebuild and reconcile trade history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from quoteloom.functions.quotes import accepted_quotes, decode_quotes
from quoteloom.functions.ticks import ARRIVAL_ORDER, valid_ticks
from quoteloom.functions.times import DAY, time_slot, utc_date
from quoteloom.operators.scan import position, previous, scan, scan_in_time
from quoteloom.sources.scratch import materialize

# Quote sources in ascending order of precedence, used to break ties on ingest time.
SOURCES = ("archive", "topic", "landing")


def price_history(prices: DataFrame, symbol: str) -> DataFrame:
    """Return the price table rows for ``symbol``, numbered in trade-time order."""
    symbol_prices = prices.filter(col("stock_symbol") == symbol)
    numbered = scan(
        symbol_prices,
        ["stock_symbol"],
        ["trade_time"],
        time_slot("trade_time", DAY),
        row_no=position(),
    )
    return numbered.select("stock_symbol", "row_no", "trade_time", "trade_price")


def price_revisions(ticks: DataFrame) -> DataFrame:
    """Return every tick that changed the price of a previously quoted trade."""
    trade_keys = ["symbol", "trade_time"]
    ticks = valid_ticks(ticks)
    # Revisions are rare, so find the revised trades first and sort only their ticks.
    revision_flags = ticks.groupBy(trade_keys).agg(
        (F.min("price") < F.max("price")).alias("is_revised")
    )
    revised_trades = materialize(revision_flags.filter("is_revised").select(trade_keys))
    candidate_ticks = ticks.join(revised_trades, trade_keys, "left_semi").distinct()
    with_old_price = scan_in_time(
        candidate_ticks, trade_keys, ARRIVAL_ORDER, old_price=previous("price")
    )
    revisions = materialize(with_old_price.filter(col("price") != col("old_price")))
    return scan_in_time(
        revisions, trade_keys, ARRIVAL_ORDER, revision_no=position()
    ).select(
        "seq",
        *trade_keys,
        col("revision_no").cast("int"),
        "ingest_time",
        "old_price",
        col("price").alias("new_price")
    )


def reconcile_prices(ticks: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Reconcile the price table against the tick log over the log's time range, per symbol and date."""
    ticks = valid_ticks(ticks)
    min_ts, max_ts = ticks.agg(
        F.min(unix_micros("trade_time")), F.max(unix_micros("trade_time"))
    ).first()
    in_range = col("trade_time").between(
        *(timestamp_micros(lit(ts).cast("bigint")) for ts in (min_ts, max_ts))
    )

    log_entry = struct(*ARRIVAL_ORDER, col("price").cast("float").alias("price"))
    logged = ticks.select("symbol", "trade_time", log_entry.alias("logged"))
    stored = stored_prices.filter(in_range).select(
        col("stock_symbol").alias("symbol"),
        "trade_time",
        struct("trade_price").alias("stored"),
    )
    merged = (
        logged.unionByName(stored, allowMissingColumns=True)
        .groupBy("trade_time", "symbol")
        .agg(F.max("logged").alias("logged"), F.max("stored").alias("stored"))
    )
    in_log = col("logged").isNotNull()
    in_store = col("stored").isNotNull()
    prices_match = col("logged.price").eqNullSafe(col("stored.trade_price"))
    return merged.groupBy("symbol", utc_date("trade_time").alias("trade_date")).agg(
        count_if(in_log & in_store & prices_match).alias("matching_count"),
        count_if(in_log & in_store & ~prices_match).alias("differing_count"),
        count_if(~in_store).alias("log_only_count"),
        count_if(~in_log).alias("store_only_count"),
    )


def merge_trade_history(
    ticks: DataFrame, messages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Merge the tick archive, raw topics and unpublished responses into one row per trade."""
    landed = responses.select(
        "poll_id",
        col("finished_at").alias("ingest_time"),
        col("response").alias("payload"),
    )
    sources = (
        valid_ticks(ticks).distinct(),
        accepted_quotes(decode_quotes(messages)),
        accepted_quotes(decode_quotes(landed)).distinct(),
    )
    archive, topic, landing = (
        quotes.select(
            "symbol", "trade_time", "ingest_time", lit(index).alias("source"), "price"
        )
        for index, quotes in enumerate(sources)
    )
    trades = (
        archive.union(topic)
        .union(landing)
        .groupBy("trade_time", "symbol")
        .agg(
            F.max(struct("ingest_time", "source", "price")).alias("last"),
            count("*").alias("quote_count"),
            F.min("ingest_time").alias("first_seen"),
        )
    )
    return trades.select(
        "symbol",
        "trade_time",
        "last.price",
        get(lit(list(SOURCES)), "last.source").alias("source_name"),
        "quote_count",
        "first_seen",
        col("last.ingest_time").alias("last_seen"),
    )
