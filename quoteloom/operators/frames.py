"""Moving and exponential averages over series of any length, computed in chunks of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    desc,
    exp,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    var_pop,
    when,
)

from quoteloom.functions.columns import floor_div

CHUNK_ROWS = 4_096

# Natural logarithms of a small weight that is still safe to divide by, and of one that underflows a double to zero.
_LOG_SMALL_WEIGHT = -200
_LOG_ZERO_WEIGHT = -746


def with_moving_moments(
    df: DataFrame,
    keys: Sequence[str],
    number: str,
    value: str,
    chunk_rows: int = CHUNK_ROWS,
    **lengths: int,
) -> DataFrame:
    """Add the ``count``, ``mean`` and population ``variance`` over a trailing window of each given length.

    ``number`` is the 1-based row number column within each key. Each chunk overlaps the end of the
    previous one so that its first frames are complete. A sliding window would rescan the whole frame
    for every row. Instead, rows are split into segments of one frame's length, so each frame is a
    suffix of one segment plus a prefix of the next, and both are running aggregates.
    """
    max_length = max(lengths.values())
    chunk_rows = max(chunk_rows, max_length)
    primary_chunk = floor_div(number, chunk_rows)
    chunk_ids = sequence(primary_chunk, floor_div(col(number) + max_length, chunk_rows))
    df = df.withColumn("_chunk", explode(chunk_ids)).repartition(*keys, "_chunk")

    def compute_moments(frame: WindowSpec) -> Column:
        agg_funcs = {"count": F.count, "mean": avg, "variance": var_pop}
        return struct(
            *[
                agg_func(value).over(frame).alias(name)
                for name, agg_func in agg_funcs.items()
            ]
        )

    for name, length in lengths.items():
        segment_window = Window.partitionBy(*keys, "_chunk", "_stretch")
        df = (
            df.withColumn("_stretch", floor_div(col(number) - 1, length))
            .withColumn(
                "_rest",
                compute_moments(
                    segment_window.orderBy(desc(number)).rowsBetween(
                        Window.unboundedPreceding, -1
                    )
                ),
            )
            .withColumn(
                "_head",
                compute_moments(
                    segment_window.orderBy(number).rowsBetween(
                        Window.unboundedPreceding, 0
                    )
                ),
            )
            .withColumn(
                "_tail",
                lag("_rest", length).over(
                    Window.partitionBy(*keys, "_chunk").orderBy(number)
                ),
            )
            .withColumn(name, _merge_moments(col("_head"), col("_tail")))
        )
    return df.filter(col("_chunk") == primary_chunk).drop(
        "_chunk", "_stretch", "_rest", "_head", "_tail"
    )


def with_exponential_averages(
    df: DataFrame,
    keys: Sequence[str],
    number: str,
    value: str,
    chunk_rows: int = CHUNK_ROWS,
    **weights: float,
) -> DataFrame:
    """Add the exponential moving average ``w * value + (1 - w) * previous average`` for each weight ``w``.

    ``number`` is the 1-based row number column within each key, and the first value seeds the average.
    The recurrence is linear, so each average is a weighted running sum within its chunk plus the
    decayed final average of the previous chunk. ``df`` is read twice.
    """
    if not all(0 < weight < 1 for weight in weights.values()):
        raise ValueError("weights must lie between 0 and 1")
    log_decays = {name: math.log1p(-weight) for name, weight in weights.items()}
    chunk_rows = min(chunk_rows, int(_LOG_SMALL_WEIGHT / min(log_decays.values())))
    rows_to_end = pmod(-col(number), lit(chunk_rows))

    def decay_factor(name: str, steps: Column) -> Column:
        return exp(steps * log_decays[name])

    # Each value's contribution to the average at the end of its chunk.
    contributions = {
        name: col(value)
        * when(col(number) == 1, 1.0).otherwise(weight)
        * decay_factor(name, rows_to_end)
        for name, weight in weights.items()
    }
    chunked = df.withColumns(
        {"_chunk": floor_div(col(number) - 1, chunk_rows), **contributions}
    )

    def compute_seed(name: str) -> Column:
        log_chunk_decay = chunk_rows * log_decays[name]
        lookback = math.ceil(_LOG_ZERO_WEIGHT / log_chunk_decay)
        prev_totals = collect_list(name).over(
            Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(-lookback, -1)
        )
        return aggregate(
            prev_totals,
            lit(0.0),
            lambda acc, total: acc * math.exp(log_chunk_decay) + total,
        )

    totals = chunked.groupBy(*keys, "_chunk").agg(
        *[F.sum(name).alias(name) for name in weights]
    )
    seeds = totals.select(
        *keys,
        "_chunk",
        struct(*[compute_seed(name).alias(name) for name in weights]).alias("_seed"),
    )

    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(number)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    averages = {
        name: F.sum(name).over(running_window) / decay_factor(name, rows_to_end)
        + col("_seed")[name] * decay_factor(name, chunk_rows - rows_to_end)
        for name in weights
    }
    return (
        chunked.join(seeds, [*keys, "_chunk"])
        .withColumns(averages)
        .drop("_chunk", "_seed")
    )


def _merge_moments(left: Column, right: Column) -> Column:
    """Merge the count, mean and variance of two sets of values. ``right`` may be empty."""
    count = left["count"] + right["count"]
    weight = right["count"] / count
    delta = right["mean"] - left["mean"]
    variance = (1 - weight) * (
        left["variance"] + weight * delta * delta
    ) + weight * right["variance"]
    merged = struct(
        count.alias("count"),
        (left["mean"] + weight * delta).alias("mean"),
        variance.alias("variance"),
    )
    return when(right["count"] > 0, merged).otherwise(left)
