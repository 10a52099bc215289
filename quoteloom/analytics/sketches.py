"""Approximate aggregations using mergeable sketches, whose size does not grow with the number of ticks."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_micros,
)

from quoteloom.functions.ticks import valid_ticks
from quoteloom.functions.times import utc_date

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def price_quantiles(ticks: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the price ``QUANTILES`` per symbol and date, with a relative rank error of at most ``rank_error``."""
    percentiles = percentile_approx(
        "price", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    by_symbol_date = valid_ticks(ticks).groupBy(
        "symbol", utc_date("ingest_time").alias("ingest_date")
    )
    return by_symbol_date.agg(
        count("*").alias("tick_count"),
        *[percentiles[index].alias(name) for index, name in enumerate(QUANTILES)]
    )


def trade_sketches(ticks: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of trade times per symbol and date, using ``2 ** precision`` registers."""
    by_symbol_date = valid_ticks(ticks).groupBy(
        "symbol", utc_date("ingest_time").alias("ingest_date")
    )
    return by_symbol_date.agg(
        count("*").alias("tick_count"),
        hll_sketch_agg(unix_micros("trade_time"), precision).alias("sketch"),
    )


def estimate_distinct_trades(sketches: DataFrame) -> DataFrame:
    """Estimate each symbol's distinct trades per date and overall (``all``) from :func:`trade_sketches` output."""
    daily = sketches.select(
        "symbol",
        col("ingest_date").cast("string").alias("period_name"),
        "tick_count",
        "sketch",
    )
    overall = sketches.groupBy("symbol", lit("all").alias("period_name")).agg(
        F.sum("tick_count").alias("tick_count"), hll_union_agg("sketch").alias("sketch")
    )
    return (
        daily.unionByName(overall)
        .withColumn("trade_estimate", hll_sketch_estimate("sketch"))
        .drop("sketch")
    )


def heavy_hitter_symbols(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the symbols that account for at least ``min_share`` of each date's ticks.

    False positives are possible, but never below half of ``min_share``. The frequent-items sketch
    tracks enough counters to keep its error below a tenth of ``min_share``.
    """
    k = math.ceil(2 / min_share)
    top_k = call_function("approx_top_k", col("symbol"), lit(k), lit(20 * k))
    daily_top_k = (
        ticks.filter(col("symbol") != "")
        .groupBy(utc_date("ingest_time").alias("ingest_date"))
        .agg(top_k.alias("heaviest"), count("*").alias("day_total"))
    )
    estimates = daily_top_k.select(
        "ingest_date", inline("heaviest").alias("symbol", "tick_estimate"), "day_total"
    )
    return estimates.filter(col("tick_estimate") >= 0.75 * min_share * col("day_total"))
