"""Downsample and simplify price series for charting."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    inline,
    min_by,
    pandas_udf,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
)

from quoteloom.functions.columns import floor_div
from quoteloom.functions.ticks import positive_prices
from quoteloom.functions.times import micros_between, utc_date
from quoteloom.sources.scratch import materialize

# Relative tolerance for treating errors as tied.
TIE_TOLERANCE = 1e-9


def downsample(stored_prices: DataFrame, num_buckets: int = 25) -> DataFrame:
    """Split each symbol's history into equal-width time buckets and keep the first, last, min and max points of each.

    This is M4 aggregation (Jugel et al., 2014): at most four points per bucket, preserving its high and low.
    """
    prices = positive_prices(stored_prices)
    bounds = prices.groupBy("stock_symbol").agg(
        F.min("trade_time").alias("first"), F.max("trade_time").alias("last")
    )
    bucket = floor_div(
        num_buckets * micros_between("first", "trade_time"),
        micros_between("first", "last") + 1,
    )
    point = struct("trade_time", "price")
    m4_points = array(
        F.min(point),
        F.max(point),
        min_by(point, struct("price", "trade_time")),
        min_by(point, struct(-col("price"), "trade_time")),
    )
    return (
        prices.join(materialize(bounds), "stock_symbol")
        .groupBy("stock_symbol", bucket.cast("int").alias("bucket_no"))
        .agg(array_distinct(m4_points).alias("kept"))
        .select("stock_symbol", "bucket_no", inline("kept"))
        .select("stock_symbol", "trade_time", "bucket_no", "price")
    )


def simplify(stored_prices: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Simplify each daily series with Douglas-Peucker, allowing an error of ``tolerance`` times its opening price.

    The table's key allows at most one row per symbol per second, which bounds the size of each daily array.
    """

    @pandas_udf("ARRAY<INT>")
    def select_point_indexes(times: pd.Series, prices: pd.Series) -> pd.Series:
        return pd.Series(
            [
                find_turning_points(t, p, tolerance * p[0])
                for t, p in zip(times, prices, strict=True)
            ]
        )

    point = struct(unix_micros("trade_time").alias("micros"), "price")
    daily_series = (
        positive_prices(stored_prices)
        .groupBy("stock_symbol", utc_date("trade_time"))
        .agg(sort_array(collect_list(point)).alias("line"))
        .withColumn("kept", select_point_indexes("line.micros", "line.price"))
    )
    points = daily_series.select(
        "stock_symbol", inline(transform("kept", lambda index: col("line")[index]))
    )
    return points.select(
        "stock_symbol", timestamp_micros("micros").alias("trade_time"), "price"
    )


def find_turning_points(
    times: np.ndarray, prices: np.ndarray, tolerance: float
) -> list[int]:
    """Return the indexes retained by the Douglas-Peucker algorithm, using vertical (price) distance as the error."""
    retained_indexes = {0, len(times) - 1}
    pending = [(0, len(times) - 1)]
    while pending:
        left, right = pending.pop()
        if right - left < 2:
            continue
        interior = slice(left + 1, right)
        time_fraction = (times[interior] - times[left]) / (times[right] - times[left])
        errors = np.abs(
            prices[interior]
            - (prices[left] + (prices[right] - prices[left]) * time_fraction)
        )
        if (max_error := errors.max()) > tolerance:
            split_index = (
                left + 1 + int(np.argmax(errors >= max_error * (1 - TIE_TOLERANCE)))
            )
            retained_indexes.add(split_index)
            pending += [(left, split_index), (split_index, right)]
    return sorted(retained_indexes)
