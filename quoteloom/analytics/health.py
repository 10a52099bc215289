"""Latency, freshness and ordering metrics for producers, quotes and channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    lit,
    when,
)

from quoteloom.functions.columns import floor_div
from quoteloom.functions.quotes import poll_failed
from quoteloom.functions.summaries import decode_points
from quoteloom.functions.ticks import ARRIVAL_ORDER, valid_ticks
from quoteloom.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    utc_date,
)
from quoteloom.operators.quantiles import exact_percentiles
from quoteloom.operators.scan import max_before, previous, scan_in_time
from quoteloom.sources.scratch import materialize


def poll_health(responses: DataFrame, interval_seconds: int = 1) -> DataFrame:
    """Count polls that failed, exceeded the polling interval or were skipped, per producer and symbol."""
    interval_micros = interval_seconds * MICROS_PER_SECOND
    group_keys = ["producer_id", "symbol"]
    duration = col("duration")
    polls = responses.select(
        "poll_id",
        *group_keys,
        "polled_at",
        micros_between("polled_at", "finished_at").alias("duration"),
        poll_failed().alias("failed"),
    ).distinct()
    ordered = scan_in_time(
        polls, group_keys, ["polled_at", "poll_id"], before=max_before("polled_at")
    )
    elapsed_intervals = floor_div(
        micros_between("before", "polled_at") + interval_micros // 2, interval_micros
    )
    return ordered.groupBy(group_keys).agg(
        count("*").alias("poll_count"),
        count_if("failed").alias("failed_count"),
        count_if(duration > interval_micros).alias("slow_count"),
        F.sum(greatest(elapsed_intervals - 1, lit(0))).alias("skipped_polls"),
        (avg(duration) / 1000).alias("mean_millis"),
        (F.max(duration) / 1000).alias("max_millis"),
    )


def quote_staleness(ticks: DataFrame, stale_seconds: float = 60.0) -> DataFrame:
    """Summarize quote age at ingestion and count out-of-order trade times, per symbol and ingest date."""
    keys = ["symbol", "ingest_date"]
    age = col("age")
    dated = valid_ticks(ticks).select(
        "symbol",
        "trade_time",
        *ARRIVAL_ORDER,
        utc_date("ingest_time").alias("ingest_date"),
    )
    ordered = scan_in_time(
        dated, keys, ARRIVAL_ORDER, distinct=True, newest=max_before("trade_time")
    )
    is_out_of_order = (col("trade_time") < col("newest")).alias("is_backward")
    ages = materialize(
        ordered.select(
            *keys,
            seconds_between("trade_time", "ingest_time").alias("age"),
            is_out_of_order,
        )
    )
    counts = ages.groupBy(keys).agg(
        count("*").alias("tick_count"),
        F.max(age).alias("max_age"),
        count_if(age > stale_seconds).alias("stale_count"),
        count_if(age < 0).alias("future_count"),
        count_if("is_backward").alias("backward_count"),
    )
    age_percentiles = exact_percentiles(
        ages, keys, "age", block=floor(age), median_age=50, p95_age=95
    )
    return counts.join(age_percentiles, keys).select(
        *keys,
        "tick_count",
        "median_age",
        "p95_age",
        "max_age",
        "stale_count",
        "future_count",
        "backward_count",
    )


def channel_delivery_audit(
    messages: DataFrame, allowed_delay_seconds: float = 5.0
) -> DataFrame:
    """Count malformed, duplicate, out-of-order and delayed messages per channel."""
    series_keys = ["channel", "symbol"]
    is_readable = col("readable")
    decoded = materialize(
        decode_points(messages).select(*series_keys, *ARRIVAL_ORDER, "x", is_readable)
    )
    delay = when(is_readable, seconds_between("x", "ingest_time"))
    totals = decoded.groupBy("channel").agg(
        count("*").alias("message_count"),
        count_if(~is_readable).alias("unreadable_count"),
        count_if(delay > allowed_delay_seconds).alias("delayed_count"),
        F.max(delay).alias("max_delay_seconds"),
    )
    points = scan_in_time(
        decoded.filter(is_readable), series_keys, ARRIVAL_ORDER, before=previous("x")
    )
    sequence_stats = points.groupBy("channel").agg(
        (count("*") - count_distinct("symbol", "x")).alias("duplicate_count"),
        count_if(col("x") < col("before")).alias("backward_count"),
    )
    return totals.join(sequence_stats, "channel", "left").select(
        "channel",
        "message_count",
        "unreadable_count",
        *[
            coalesce(name, lit(0)).alias(name)
            for name in ("duplicate_count", "backward_count")
        ],
        "delayed_count",
        "max_delay_seconds",
    )
