"""Price aggregations over ingestion-time windows.

Repeated polls are not deduplicated, so each price is weighted by how long it was quoted, and a stale
quote is assigned to the window in which it was ingested.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from quoteloom.functions.columns import floor_div
from quoteloom.functions.ticks import last_by_arrival, valid_ticks
from quoteloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WINDOW_SECONDS,
    period_start,
    slot_end,
    time_slot,
    utc_date,
)
from quoteloom.operators.scan import previous, scan

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def price_aggregates() -> list[Column]:
    """Return aggregate expressions over ticks whose results :func:`rollup_aggregates` can merge."""
    return [
        count("*").alias("tick_count"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ]


def rollup_aggregates() -> list[Column]:
    agg_funcs = {
        "tick_count": F.sum,
        "price_sum": F.sum,
        "min_price": F.min,
        "max_price": F.max,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def average() -> Column:
    """Return the mean price computed from ``price_sum`` and ``tick_count``."""
    return (col("price_sum") / col("tick_count")).alias("average")


def window_totals(
    ticks: DataFrame, seconds: int = WINDOW_SECONDS, *extra_aggs: Column
) -> DataFrame:
    """Aggregate valid ticks per symbol and tumbling window, indexed by ``slot``. Empty windows are omitted."""
    slot = time_slot("ingest_time", seconds).alias("slot")
    return (
        valid_ticks(ticks).groupBy("symbol", slot).agg(*price_aggregates(), *extra_aggs)
    )


def window_averages(ticks: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Return each symbol's mean price for every window that contains a valid tick."""
    return window_totals(ticks, seconds).select(
        "symbol", slot_end("slot", seconds).alias("window_end"), average()
    )


def window_price_stats(ticks: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Return the price count, sum, mean, min and max, plus the mean trade time, per symbol and window."""
    totals = window_totals(
        ticks, seconds, F.sum(unix_seconds("trade_time")).alias("trade_seconds")
    )
    return totals.select(
        "symbol",
        slot_end("slot", seconds).alias("window_end"),
        "tick_count",
        "price_sum",
        average(),
        "min_price",
        "max_price",
        timestamp_seconds(floor_div("trade_seconds", col("tick_count"))).alias(
            "snapshot_time"
        ),
    )


def sliding_totals(
    ticks: DataFrame, length_seconds: int = MINUTE, step_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Aggregate prices per symbol over sliding windows that advance by ``step_seconds``.

    Ticks are pre-aggregated to one row per step, and only those rows are exploded into the windows.
    """
    if length_seconds % step_seconds:
        raise ValueError("the window length must be a multiple of the step")
    # Co-locate adjacent steps so their exploded rows are partially aggregated before the next shuffle.
    partials = window_totals(ticks, step_seconds).repartition(
        "symbol", floor_div(col("slot") * step_seconds, HOUR)
    )
    window_end_slots = sequence(
        "slot", col("slot") + (length_seconds // step_seconds - 1)
    )
    windows = partials.withColumn("slot", explode(window_end_slots))
    return windows.groupBy(
        "symbol", slot_end("slot", step_seconds).alias("window_end")
    ).agg(*rollup_aggregates())


def summary_rollup(ticks: DataFrame) -> DataFrame:
    """Roll up prices by minute, hour and day. Averages are computed over ticks, not over window averages."""
    minute = period_start(
        timestamp_seconds(col("slot") * WINDOW_SECONDS), MINUTE
    ).alias("minute")
    totals = (
        window_totals(ticks)
        .groupBy("symbol", minute)
        .agg(*rollup_aggregates(), count("*").alias("window_count"))
    )
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start("minute", seconds).alias("period_start"),
        )
        for grain, seconds in GRAINS.items()
    ]
    return (
        totals.select("*", inline(array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(*rollup_aggregates(), F.sum("window_count").alias("window_count"))
        .select(
            "symbol",
            "grain",
            "period_start",
            "tick_count",
            "window_count",
            average(),
            "min_price",
            "max_price",
        )
    )


def gap_filled_averages(
    ticks: DataFrame, max_age: int = 12, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return window averages, forward-filling up to ``max_age`` windows of each gap."""
    windows = scan(
        window_totals(ticks, seconds).select("symbol", "slot", "tick_count", average()),
        ["symbol"],
        order=["slot"],
        block=floor_div(col("slot") * seconds, DAY),
        before=previous(struct("slot", "average")),
    )
    gap_size = coalesce(col("slot") - col("before.slot") - 1, lit(0))
    age = col("age_windows")
    is_filled = age > 0
    slot = when(is_filled, col("before.slot") + age).otherwise(col("slot"))
    ages = sequence(lit(0), least(gap_size, lit(max_age)).cast("int"))
    return windows.withColumn("age_windows", explode(ages)).select(
        "symbol",
        slot_end(slot, seconds).alias("window_end"),
        when(is_filled, col("before.average"))
        .otherwise(col("average"))
        .alias("average"),
        when(is_filled, 0).otherwise(col("tick_count")).alias("tick_count"),
        age,
    )


def repeated_poll_bias(ticks: DataFrame) -> DataFrame:
    """Compare the mean price over all polls with the mean over deduplicated trades, per symbol and hour."""
    hour = period_start("ingest_time", HOUR).alias("hour_start")
    trades = (
        valid_ticks(ticks)
        .groupBy("trade_time", "symbol", hour)
        .agg(
            count("*").alias("polls"),
            F.sum("price").alias("price_sum"),
            last_by_arrival("price").alias("price"),
        )
    )
    return trades.groupBy("symbol", "hour_start").agg(
        F.sum("polls").alias("poll_count"),
        (F.sum("price_sum") / F.sum("polls")).alias("poll_average"),
        count("*").alias("trade_count"),
        avg("price").alias("trade_average"),
        F.max("polls").alias("most_repeats"),
    )


def mixed_window_bias(ticks: DataFrame, seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Compare each window's cross-symbol average with the average of the symbol it would be labelled with.

    A cross-symbol summary takes its label from the window's first tick in log order, so it is only
    correct for single-symbol topics. ``bias`` is the cross-symbol average minus that symbol's average.
    """
    symbol_totals = window_totals(ticks, seconds, F.min("seq").alias("first_seq"))
    windows = symbol_totals.groupBy(slot_end("slot", seconds).alias("window_end")).agg(
        count("*").alias("symbol_count"),
        F.min(struct("first_seq", "symbol", average())).alias("label"),
        *rollup_aggregates(),
    )
    label_avg = col("label.average")
    mixed_avg = average()
    metrics = [
        label_avg.alias("own_average"),
        mixed_avg.alias("mixed_average"),
        (mixed_avg - label_avg).alias("bias"),
    ]
    return windows.select("window_end", "symbol_count", "label.symbol", *metrics)


def summarize_batch(ticks: DataFrame) -> DataFrame:
    """Aggregate valid ticks across symbols into one row, labelled by the first tick in log order.

    The result is empty if there are no valid ticks.
    """
    summary = valid_ticks(ticks).agg(
        F.min("ingest_time").alias("first_arrival"),
        F.min(struct("seq", "symbol", "trade_time")).alias("first"),
        *price_aggregates(),
    )
    return summary.filter(col("tick_count") > 0).select(
        utc_date("first_arrival").alias("batch_date"),
        "first.symbol",
        col("first.trade_time").alias("last_trade_time"),
        col("tick_count").alias("record_count"),
        average(),
        "min_price",
        "max_price",
    )
