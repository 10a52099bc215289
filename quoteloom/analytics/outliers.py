"""Outlier detection for bad prints: prices that pass validation but would distort an average."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    get,
    greatest,
    inline,
    lit,
    pandas_udf,
    shiftright,
    sort_array,
    stddev_pop,
    struct,
    transform,
)

from quoteloom.functions.columns import with_columns_once
from quoteloom.functions.ticks import valid_ticks
from quoteloom.functions.times import HOUR, MINUTE, period_start, time_slot
from quoteloom.operators.groups import GROUP_LIMIT, find_hot_keys
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.quantiles import exact_percentiles
from quoteloom.sources.scratch import materialize

SYMBOL_MINUTE_KEYS = ["symbol", "minute"]
SYMBOL_HOUR_KEYS = ["symbol", "hour_start"]

# A spike's distance from the median exceeds both this many median absolute deviations and this fraction of the median.
SPIKE_DEVIATIONS = 10
SPIKE_RELATIVE_THRESHOLD = 0.05
SPIKE_MIN_TICKS = 5

# Sigma clipping drops prices further from the mean than this many standard deviations plus this fraction of the mean.
CLIP_DEVIATIONS = 3
CLIP_TOLERANCE = 1e-9

CLIPPED_SCHEMA = "tick_count BIGINT, raw_average DOUBLE, kept_count BIGINT, clipped_average DOUBLE, round_count INT"
CLIPPED_COLUMNS = [field.split()[0] for field in CLIPPED_SCHEMA.split(", ")]


def price_spikes(ticks: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Return ticks that are outliers relative to the median price for their symbol and minute.

    Groups of up to ``group_limit`` ticks are sorted as a single array; larger groups use distributed ranking.
    """
    ticks = (
        valid_ticks(ticks)
        .drop("trade_time")
        .withColumn("minute", time_slot("ingest_time", MINUTE))
    )
    hot_keys = find_hot_keys(ticks, SYMBOL_MINUTE_KEYS, group_limit)
    if hot_keys is None:
        with_medians = _medians_in_arrays(ticks)
    else:
        with_medians = _medians_in_arrays(
            ticks.join(hot_keys, SYMBOL_MINUTE_KEYS, "left_anti")
        ).unionByName(
            _medians_distributed(ticks.join(hot_keys, SYMBOL_MINUTE_KEYS, "left_semi"))
        )
    is_spike = (
        (col("tick_count") >= SPIKE_MIN_TICKS)
        & (_deviation() > SPIKE_DEVIATIONS * col("median_deviation"))
        & (_deviation() > SPIKE_RELATIVE_THRESHOLD * F.abs("median_price"))
    )
    return with_medians.where(is_spike).select(
        "seq", "symbol", "ingest_time", "price", "median_price", "median_deviation"
    )


def clipped_average(ticks: DataFrame, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Compute hourly mean prices per symbol, applying sigma clipping until no outliers remain.

    Each group is pre-aggregated to distinct prices and their counts. Groups with up to ``group_limit``
    distinct prices are clipped within a single task; larger groups use one distributed aggregation per iteration.
    """
    ticks = valid_ticks(ticks).select(
        "symbol", period_start("ingest_time", HOUR).alias("hour_start"), "price"
    )
    counts = materialize(ticks.groupBy(*SYMBOL_HOUR_KEYS, "price").count())
    hot_keys = find_hot_keys(counts, SYMBOL_HOUR_KEYS, group_limit)
    if hot_keys is None:
        return _clip_in_tasks(counts)
    small_groups = _clip_in_tasks(counts.join(hot_keys, SYMBOL_HOUR_KEYS, "left_anti"))
    return small_groups.unionByName(
        _clip_distributed(
            materialize(ticks.join(hot_keys, SYMBOL_HOUR_KEYS, "left_semi"))
        )
    )


def _deviation() -> Column:
    return F.abs(col("price") - col("median_price"))


def _lower_median(values: Column) -> Column:
    return get(sort_array(values), shiftright(col("tick_count") - 1, 1))


def _medians_in_arrays(ticks: DataFrame) -> DataFrame:
    grouped = ticks.groupBy(SYMBOL_MINUTE_KEYS).agg(
        collect_set(struct("seq", "ingest_time", "price")).alias("ticks")
    )
    prices = col("ticks.price")
    grouped = with_columns_once(
        grouped.withColumn("tick_count", F.size("ticks")),
        median_price=_lower_median(prices),
    )
    deviations = transform(prices, lambda price: F.abs(price - col("median_price")))
    grouped = with_columns_once(grouped, median_deviation=_lower_median(deviations))
    return grouped.select("*", inline("ticks")).drop("ticks")


def _medians_distributed(ticks: DataFrame) -> DataFrame:
    ticks = materialize(ticks.distinct())
    tick_counts = ticks.groupBy(SYMBOL_MINUTE_KEYS).agg(count("*").alias("tick_count"))
    # Block width is roughly 0.01% of the value, so it scales to prices and deviations of any magnitude.
    block = floor(asinh(col("value")) * 10_000)
    for name, value in (
        ("median_price", col("price")),
        ("median_deviation", _deviation()),
    ):
        medians = exact_percentiles(
            ticks.withColumn("value", value),
            SYMBOL_MINUTE_KEYS,
            "value",
            block,
            **{name: 50},
        )
        ticks = ticks.join(materialize(medians), SYMBOL_MINUTE_KEYS)
    return lookup_join(ticks, tick_counts, SYMBOL_MINUTE_KEYS)


def _sigma_clip(
    prices: np.ndarray, counts: np.ndarray
) -> tuple[int, float, int, float, int]:
    raw_stats = counts.sum(), prices @ counts / counts.sum()
    iterations = 0
    while True:
        size = counts.sum()
        mean = prices @ counts / size
        deviations = np.abs(prices - mean)
        is_outlier = deviations > CLIP_DEVIATIONS * np.sqrt(
            deviations**2 @ counts / size
        ) + CLIP_TOLERANCE * abs(mean)
        if not is_outlier.any():
            return *raw_stats, size, mean, iterations
        prices = prices[~is_outlier]
        counts = counts[~is_outlier]
        iterations = iterations + 1


def _clip_in_tasks(counts: DataFrame) -> DataFrame:
    @pandas_udf(CLIPPED_SCHEMA)
    def clip_prices(prices: pd.Series, weights: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_sigma_clip, prices, weights), columns=CLIPPED_COLUMNS)

    grouped = counts.groupBy(SYMBOL_HOUR_KEYS).agg(
        collect_list(struct("price", "count")).alias("levels")
    )
    clipped = grouped.withColumn("clipped", clip_prices("levels.price", "levels.count"))
    return clipped.select(*SYMBOL_HOUR_KEYS, "clipped.*")


def _clip_distributed(ticks: DataFrame) -> DataFrame:
    """Narrow each group's price range until its minimum and maximum are within the clipping threshold of the mean."""
    mean = col("clipped_average")
    threshold = CLIP_DEVIATIONS * col("spread") + CLIP_TOLERANCE * F.abs(mean)
    agg_exprs = [
        count("*").alias("kept_count"),
        avg("price").alias("clipped_average"),
        stddev_pop("price").alias("spread"),
        F.min("price").alias("low"),
        F.max("price").alias("high"),
    ]
    has_outliers = greatest(mean - col("low"), col("high") - mean) > threshold
    is_inlier = col("price").between(col("low"), col("high")) & (
        F.abs(col("price") - mean) <= threshold
    )

    hourly_stats = ticks.groupBy(SYMBOL_HOUR_KEYS).agg(*agg_exprs)
    hourly_stats = materialize(
        hourly_stats.withColumns({"tick_count": col("kept_count"), "raw_average": mean})
    )
    converged = []
    while True:
        converged.append(
            hourly_stats.where(~has_outliers).withColumn(
                "round_count", lit(len(converged))
            )
        )
        hourly_stats = hourly_stats.where(has_outliers)
        if hourly_stats.isEmpty():
            return reduce(DataFrame.unionByName, converged).select(
                *SYMBOL_HOUR_KEYS, *CLIPPED_COLUMNS
            )
        inliers = ticks.join(hourly_stats, SYMBOL_HOUR_KEYS).where(is_inlier)
        hourly_stats = materialize(
            inliers.groupBy(*SYMBOL_HOUR_KEYS, "tick_count", "raw_average").agg(
                *agg_exprs
            )
        )
