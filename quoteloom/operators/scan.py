"""Per-key running aggregates, computed as a parallel prefix scan to tolerate skew.

A window partitioned by key sorts all of a key's rows in one task. This module instead splits the
rows into consecutive blocks and aggregates each block to one row. Those partial aggregates are
accumulated in order, and each result is prepended to the next block as a seed row. A window over
the seed and its block then gives the same result as a window over the whole key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bitwise_not,
    col,
    lag,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    unix_micros,
    when,
)

from quoteloom.functions.columns import ColumnOrName, as_column, floor_div
from quoteloom.functions.times import MICROS_PER_SECOND, MINUTE
from quoteloom.sources.scratch import materialize

# Skew threshold: a key's one-minute block is split further if it has more rows than this.
CROWDED_ROWS = 4_000_000


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An associative aggregate ``fold`` of ``value`` over the preceding rows and, if ``inclusive``, the current row."""

    value: Column
    fold: Callable[[str], Column]
    inclusive: bool

    def of_block(self, name: str, order: Column) -> Column:
        """Return an aggregate expression for a whole block that does not depend on input row order."""
        if self.fold is _last_ignoring_nulls:
            return max_by(name, when(col(name).isNotNull(), order))
        return self.fold(name)


def position() -> RunningAggregate:
    """Return the 1-based row number."""
    return running_sum(lit(1))


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row."""
    return RunningAggregate(as_column(value), F.sum, inclusive=True)


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum over the preceding rows, or null for the first row."""
    return RunningAggregate(as_column(value), F.max, inclusive=False)


def previous(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value before the current row."""
    return RunningAggregate(as_column(value), _last_ignoring_nulls, inclusive=False)


def last_non_null(value: ColumnOrName) -> RunningAggregate:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return RunningAggregate(as_column(value), _last_ignoring_nulls, inclusive=True)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add the running aggregates in ``columns``, computed per key in ascending ``order``.

    ``block`` must be non-decreasing in ``order`` and must bound a key's rows per block, e.g. the date
    of a five-second window. ``df`` is read twice and shuffled once, so materialize it first if it is
    expensive to compute.
    """
    prepared = _with_scan_columns(df, order, block, columns)
    return _seeded_scan(
        prepared,
        _aggregate_blocks(prepared, keys, len(order), columns),
        keys,
        len(order),
        columns,
    )


def scan_in_time(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    backwards: bool = False,
    distinct: bool = False,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates like :func:`scan`, allowing any number of rows per timestamp.

    ``order`` is a timestamp followed by integer tiebreakers. Rows are grouped into one-minute blocks.
    Skewed blocks are detected by row count and split into ranges of roughly equal size, at the cost
    of a third pass over ``df``.

    If ``distinct`` is set, rows are deduplicated on keys, order and the input values of ``columns``
    without an extra shuffle. Duplicates still contribute to the aggregates, so sums are not supported.
    """
    if distinct and any(agg.fold is F.sum for agg in columns.values()):
        raise ValueError("a running sum would count the copies that distinct drops")
    order = [unix_micros(order[0]), *map(as_column, order[1:])]
    if backwards:
        order = [bitwise_not(sort_col) for sort_col in order]
    prepared = _with_scan_columns(
        df, order, floor_div(order[0], MINUTE * MICROS_PER_SECOND), columns
    )
    block_aggs = materialize(_aggregate_blocks(prepared, keys, len(order), columns))
    is_skewed = col("_rows") > CROWDED_ROWS
    if not block_aggs.filter(is_skewed).isEmpty():
        # Join on a struct so that blocks with null keys also match.
        block_key = struct("_block", *keys)
        skewed_blocks = block_aggs.filter(is_skewed).select(block_key.alias("_crowded"))
        join_cond = block_key == col("_crowded")
        skewed_rows = materialize(prepared.join(skewed_blocks, join_cond, "left_semi"))
        # Range boundaries are sampled, so materialize the split to keep it consistent across both reads.
        partitioned = skewed_rows.repartitionByRange(
            *keys, *_sort_column_names(len(order))
        )
        split_rows = materialize(_with_range_block(partitioned, spark_partition_id()))
        prepared = _with_range_block(
            prepared.join(skewed_blocks, join_cond, "left_anti"), lit(0)
        ).union(split_rows)
        block_aggs = _with_range_block(block_aggs.filter(~is_skewed), lit(0)).union(
            _aggregate_blocks(split_rows, keys, len(order), columns)
        )
    return _seeded_scan(prepared, block_aggs, keys, len(order), columns, distinct)


def numbered(df: DataFrame, order: Sequence[ColumnOrName], name: str) -> DataFrame:
    """Add the column ``name`` with a global 1-based row number in ascending ``order``."""
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    return scan(partitioned, [], order, col("_range"), **{name: position()}).drop(
        "_range"
    )


def _sort_column_names(count: int) -> list[str]:
    return [f"_order{index}" for index in range(count)]


def _with_scan_columns(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    block: Column,
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    sort_columns = dict(
        zip(_sort_column_names(len(order)), map(as_column, order), strict=True)
    )
    values = {name: agg.value for name, agg in columns.items()}
    return df.withColumns({"_block": block, **sort_columns, **values})


def _with_range_block(df: DataFrame, range_id: Column) -> DataFrame:
    return df.withColumn(
        "_block", struct(col("_block").alias("minute"), range_id.alias("range"))
    )


def _aggregate_blocks(
    df: DataFrame,
    keys: Sequence[str],
    num_sort_cols: int,
    columns: dict[str, RunningAggregate],
) -> DataFrame:
    order = struct(*_sort_column_names(num_sort_cols))
    agg_exprs = [agg.of_block(name, order).alias(name) for name, agg in columns.items()]
    return df.groupBy("_block", *keys).agg(*agg_exprs, F.count("*").alias("_rows"))


def _seeded_scan(
    df: DataFrame,
    block_aggs: DataFrame,
    keys: Sequence[str],
    num_sort_cols: int,
    columns: dict[str, RunningAggregate],
    distinct: bool = False,
) -> DataFrame:
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = block_aggs.withColumns(
        {name: agg.fold(name).over(preceding_blocks) for name, agg in columns.items()}
    )
    seeds = seeds.filter(reduce(or_, [col(name).isNotNull() for name in columns])).drop(
        "_rows"
    )

    seeded = df.withColumn("_is_row", lit(True)).unionByName(
        seeds, allowMissingColumns=True
    )
    order = [*_sort_column_names(num_sort_cols), *(columns if distinct else ())]
    block_window = Window.partitionBy("_block", *keys).orderBy(
        asc_nulls_first("_is_row"), *order
    )
    window_exprs = {
        name: agg.fold(name).over(
            block_window.rowsBetween(
                Window.unboundedPreceding, 0 if agg.inclusive else -1
            )
        )
        for name, agg in columns.items()
    }
    if distinct:
        matches_previous = [
            lag(name).over(block_window).eqNullSafe(col(name))
            for name in ("_is_row", *order)
        ]
        window_exprs["_is_row"] = col("_is_row") & ~reduce(and_, matches_previous)
    return (
        seeded.withColumns(window_exprs)
        .filter("_is_row")
        .drop("_block", "_is_row", *_sort_column_names(num_sort_cols))
    )


def _last_ignoring_nulls(name: str) -> Column:
    return last(name, ignorenulls=True)
