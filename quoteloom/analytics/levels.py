"""Detect price level shifts (change points) by binary segmentation of each symbol's minute closes."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pandas_udf,
    sort_array,
    struct,
    transform,
    var_pop,
    when,
)

from quoteloom.analytics.bars import minute_closes
from quoteloom.functions.times import DAY, time_slot
from quoteloom.operators.groups import GROUP_LIMIT, find_hot_keys
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.scan import position, running_sum, scan
from quoteloom.sources.scratch import materialize

# A segment is keyed by its symbol and its start offset within that symbol's closes.
SEGMENT_KEYS = ["stock_symbol", "skipped"]

# A split requires at least this many closes on each side, with means that differ by more than this factor.
MIN_SEGMENT_SIZE = 10
MIN_SHIFT_RATIO = 1.05

# Relative tolerance for treating squared errors as tied.
TIE_TOLERANCE = 1e-9


def price_level_shifts(
    stored_prices: DataFrame, group_limit: int = GROUP_LIMIT
) -> DataFrame:
    """Repeatedly split each symbol's history at the point that minimizes squared error, until no shift remains.

    Segments with more than ``group_limit`` closes are split with a distributed scan. Smaller ones are
    fully segmented within a single task.
    """
    closes = materialize(
        minute_closes(stored_prices).withColumn("skipped", lit(0).cast("bigint"))
    )
    results = []
    while (hot_keys := find_hot_keys(closes, SEGMENT_KEYS, group_limit)) is not None:
        results.append(
            _segment_in_tasks(closes.join(hot_keys, SEGMENT_KEYS, "left_anti"))
        )
        unsplit_segments, closes = _split_segments_once(
            closes.join(hot_keys, SEGMENT_KEYS, "left_semi")
        )
        results.append(unsplit_segments)
    return reduce(DataFrame.unionByName, results, _segment_in_tasks(closes))


def find_best_split(prices: np.ndarray) -> int | None:
    """Return the best split index (the left segment's size), or None if the size or shift threshold is not met."""
    size = len(prices)
    if size < 2 * MIN_SEGMENT_SIZE:
        return None
    centred = prices - prices.mean()
    left_sizes = np.arange(MIN_SEGMENT_SIZE, size - MIN_SEGMENT_SIZE + 1)
    errors = centred @ centred - np.cumsum(centred)[left_sizes - 1] ** 2 * size / (
        left_sizes * (size - left_sizes)
    )
    split_index = int(
        left_sizes[
            np.argmax(errors <= errors.min() + TIE_TOLERANCE * abs(errors.min()))
        ]
    )
    low_mean, high_mean = sorted(
        (prices[:split_index].mean(), prices[split_index:].mean())
    )
    return split_index if high_mean > MIN_SHIFT_RATIO * low_mean else None


def _segment_prices(prices: np.ndarray) -> list[dict]:
    segments, pending = [], [(0, len(prices))]
    while pending:
        start, stop = pending.pop()
        if (split_index := find_best_split(prices[start:stop])) is None:
            segments.append(
                {"start": start, "stop": stop, "mean_price": prices[start:stop].mean()}
            )
        else:
            pending += [(start, start + split_index), (start + split_index, stop)]
    return segments


def _segment_in_tasks(closes: DataFrame) -> DataFrame:
    @pandas_udf("ARRAY<STRUCT<start: INT, stop: INT, mean_price: DOUBLE>>")
    def find_segments(prices: pd.Series) -> pd.Series:
        return prices.map(_segment_prices)

    series = closes.groupBy(SEGMENT_KEYS).agg(
        sort_array(collect_list(struct("minute_start", "price"))).alias("line")
    )
    periods = transform(
        "segments",
        lambda segment: struct(
            col("line")[segment["start"]]["minute_start"].alias("first_minute"),
            col("line")[segment["stop"] - 1]["minute_start"].alias("last_minute"),
            (segment["stop"] - segment["start"]).cast("bigint").alias("minute_count"),
            segment["mean_price"].alias("mean_price"),
        ),
    )
    return series.withColumn("segments", find_segments("line.price")).select(
        "stock_symbol", inline(periods)
    )


def _split_segments_once(closes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`find_best_split` with running sums. Return unsplit segments and the closes of split segments."""
    size, mean, n_left, cusum = map(
        col, ("minute_count", "mean_price", "left", "excess")
    )
    segments = materialize(
        closes.groupBy(SEGMENT_KEYS).agg(
            F.min("minute_start").alias("first_minute"),
            F.max("minute_start").alias("last_minute"),
            count("*").alias("minute_count"),
            avg("price").alias("mean_price"),
            var_pop("price").alias("variance"),
        )
    )
    scanned = scan(
        closes.join(segments.drop("first_minute", "last_minute"), SEGMENT_KEYS),
        SEGMENT_KEYS,
        order=["minute_start"],
        block=time_slot("minute_start", DAY),
        left=position(),
        excess=running_sum(col("price") - mean),
    )
    sse = size * (col("variance") - cusum * cusum / (n_left * (size - n_left)))
    scanned = materialize(
        scanned.withColumn(
            "error",
            when(n_left.between(MIN_SEGMENT_SIZE, size - MIN_SEGMENT_SIZE), sse),
        )
    )

    min_errors = scanned.groupBy(SEGMENT_KEYS).agg(F.min("error").alias("least"))
    split_means = (mean + cusum / n_left, mean - cusum / (size - n_left))
    is_shift = greatest(*split_means) > MIN_SHIFT_RATIO * least(*split_means)
    splits = materialize(
        lookup_join(scanned, min_errors, SEGMENT_KEYS)
        .where(col("error") <= col("least") + TIE_TOLERANCE * F.abs("least"))
        .groupBy(SEGMENT_KEYS)
        .agg(F.min(n_left).alias("cut"), min_by(is_shift, n_left).alias("is_shift"))
        .where("is_shift")
    )
    offset = col("skipped") + when(n_left > col("cut"), col("cut")).otherwise(0)
    split_closes = scanned.join(splits, SEGMENT_KEYS).select(
        "stock_symbol", "minute_start", "price", offset.alias("skipped")
    )
    return segments.join(splits, SEGMENT_KEYS, "left_anti").drop(
        "skipped", "variance"
    ), materialize(split_closes)
