"""Operators that match events to the time intervals containing them, per key.

Events have ``ingest_time`` and ``seq``. Intervals have an inclusive ``start`` and an exclusive ``end``,
which is null if the interval is open-ended. A hot key has many events and many intervals, so all of
these operators avoid a per-key Cartesian product of events and intervals.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    flatten,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    when,
    xxhash64,
)

from quoteloom.functions.columns import floor_div
from quoteloom.functions.ticks import ARRIVAL_ORDER
from quoteloom.functions.times import DAY, END_OF_TIME, MINUTE, time_slot
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.scan import running_sum, scan_in_time
from quoteloom.sources.scratch import materialize

BIN_SECONDS = 5 * MINUTE
EVENTS_PER_SALT_BUCKET = 256
SALT_BUCKETS_PER_TASK = 4_096


@dataclass(frozen=True, eq=False)
class PagedEvents:
    """Each key's events in ``pages`` of ``size``, with the event count before each interval boundary in ``ends``."""

    pages: DataFrame
    ends: DataFrame
    size: int

    def only(self, *fields: str) -> "PagedEvents":
        """Return a copy with the events projected to ``fields``."""
        events = arrays_zip(*[col("_events")[field].alias(field) for field in fields])
        return replace(self, pages=self.pages.withColumn("_events", events))


# Either a DataFrame of events or the output of :func:`paginate_events`.
Events = DataFrame | PagedEvents


def interval_join(
    events: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each event to every interval that contains it.

    Both sides are joined on time bins of a few minutes. Large bins are salted into buckets of a few
    hundred events, which spreads the output of a hot key across all tasks. ``events`` is read twice.
    """
    events = events.withColumn("_cell", time_slot("ingest_time", BIN_SECONDS))
    num_salt_buckets = ceil(count("*") / EVENTS_PER_SALT_BUCKET).alias("_lanes")
    bins = materialize(events.groupBy(*keys, "_cell").agg(num_salt_buckets))
    salted_events = events.join(bins, [*keys, "_cell"]).withColumn(
        "_lane", pmod(xxhash64("seq"), "_lanes")
    )
    salted_intervals = _join_overlapping_bins(intervals, bins, keys).withColumn(
        "_lane", explode(sequence(lit(0), col("_lanes") - 1))
    )

    # The inputs are far smaller than the output, so the partition count must not be based on input size.
    join_keys = [*keys, "_cell", "_lane"]
    (total_buckets,) = bins.agg(F.sum("_lanes")).first()
    shuffle_partitions = int(
        events.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        min(total_buckets or 1, shuffle_partitions),
        (total_buckets or 1) // SALT_BUCKETS_PER_TASK,
    )
    left, right = (
        df.drop("_lanes").repartition(num_partitions, *join_keys)
        for df in (salted_intervals, salted_events)
    )
    in_interval = (col("ingest_time") >= col("start")) & (
        col("ingest_time") < _effective_end()
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .filter(in_interval)
        .drop("_cell", "_lane")
    )


def interval_tails(
    events: Events, intervals: DataFrame, keys: Sequence[str], n: int, output_col: str
) -> DataFrame:
    """Add the array column ``output_col`` with each interval's last ``n`` events, oldest first."""
    return _collect_interval_slices(
        events, intervals, keys, n, output_col, _low=greatest("_low", col("_high") - n)
    )


def interval_heads(
    events: Events, intervals: DataFrame, keys: Sequence[str], n: int, output_col: str
) -> DataFrame:
    """Add the array column ``output_col`` with each interval's first ``n`` events, oldest first."""
    return _collect_interval_slices(
        events, intervals, keys, n, output_col, _high=least("_high", col("_low") + n)
    )


def paginate_events(
    events: DataFrame, intervals: DataFrame, keys: Sequence[str], n: int
) -> PagedEvents:
    """Sort and paginate events once, for reuse in looking up the first or last ``n`` events of any of ``intervals``.

    Events are grouped into pages before being materialized, so later steps read one row per page, not per event.
    """
    fields = [
        *ARRIVAL_ORDER,
        *(column for column in events.columns if column not in (*keys, *ARRIVAL_ORDER)),
    ]
    is_event = col("_is_event")
    timeline = _compute_running_counts(
        events, intervals, keys, counted=is_event
    ).select(
        *keys,
        when(is_event, floor_div(col("_count") - 1, n)).alias("_page"),
        *[when(~is_event, col(name)).alias(name) for name in ("_time", "_count")],
        *fields,
    )
    # Each interval boundary is its own group. Repartition first so pages aren't built in tasks holding sort buffers.
    group_keys = [*keys, "_page", "_time", "_count"]
    has_page = col("_page").isNotNull()
    page_events = sort_array(collect_list(when(has_page, struct(*fields)))).alias(
        "_events"
    )
    grouped = materialize(
        timeline.repartition(*group_keys).groupBy(*group_keys).agg(page_events)
    )
    return PagedEvents(
        grouped.filter(has_page).select(*keys, "_page", "_events"),
        grouped.filter(~has_page),
        n,
    )


def _collect_interval_slices(
    events: Events,
    intervals: DataFrame,
    keys: Sequence[str],
    n: int,
    output_col: str,
    **bound_overrides: Column,
) -> DataFrame:
    """Collect up to ``n`` consecutive events per interval. With a page size of ``n``, they span at most two pages."""
    paged = (
        events
        if isinstance(events, PagedEvents)
        else paginate_events(events, intervals, keys, n)
    )
    if paged.size != n:
        raise ValueError(f"the events are in pages of {paged.size}, not of {n}")
    slices = _with_boundary_counts(intervals, paged.ends, keys).withColumns(
        bound_overrides
    )
    for page_offset, page_col in enumerate(["_first_page", "_second_page"]):
        slices = slices.withColumn("_page", floor_div("_low", n) + page_offset)
        slices = lookup_join(
            slices,
            paged.pages.withColumnRenamed("_events", page_col),
            [*keys, "_page"],
            "left",
        )
    both_pages = flatten(array_compact(array("_first_page", "_second_page")))
    event_slice = F.slice(
        both_pages,
        (col("_low") % n + 1).cast("int"),
        (col("_high") - col("_low")).cast("int"),
    )
    return slices.select(
        *intervals.columns, coalesce(event_slice, array()).alias(output_col)
    )


def interval_statistics(
    events: DataFrame, intervals: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each interval's event ``count`` and the ``first``, ``last``, ``min`` and ``max`` of ``value_col``.

    Interval boundaries split each key's timeline into segments. Events are aggregated per segment and
    rolled up into a segment tree, so each interval combines at most two nodes per level.
    The rows of ``intervals`` must be distinct.
    """
    timeline = _compute_running_counts(
        events.select(*keys, *ARRIVAL_ORDER, value_col),
        intervals,
        keys,
        counted=~col("_is_event"),
    )
    event = when(col("_is_event"), struct(*ARRIVAL_ORDER, value_col))
    leaf_columns = {
        "count": col("_is_event").cast("int"),
        "first": event,
        "last": event,
    }
    agg_funcs = {
        "count": F.sum,
        "first": F.min,
        "last": F.max,
        "min": F.min,
        "max": F.max,
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    segments = materialize(
        timeline.filter(col("_count") > 0)
        .withColumns({**leaf_columns, "min": col(value_col), "max": col(value_col)})
        .groupBy(*keys, "_count")
        .agg(F.min("_time").alias("_time"), *agg_exprs)
    )

    node_keys = [*keys, "_width", "_node"]
    segment_tree = (
        segments.withColumn("_width", explode(_powers_of_two_up_to(col("_count"))))
        .withColumn("_node", floor_div("_count", col("_width")))
        .groupBy(*node_keys)
        .agg(*agg_exprs)
    )
    # At each level, only the first and last nodes within an interval can have a parent that extends beyond it.
    first_node = floor_div(col("_low") + col("_width") - 1, col("_width"))
    last_node = floor_div("_high", col("_width")) - 1
    boundary_nodes = array(
        when(first_node % 2 == 1, first_node), when(last_node % 2 == 0, last_node)
    )
    covering_nodes = (
        _with_boundary_counts(intervals, segments, keys)
        .withColumn(
            "_width", explode_outer(_powers_of_two_up_to(col("_high") - col("_low")))
        )
        .withColumn(
            "_node",
            explode_outer(when(first_node <= last_node, array_compact(boundary_nodes))),
        )
    )
    stats = (
        lookup_join(covering_nodes, segment_tree, node_keys, "left")
        .groupBy(*intervals.columns)
        .agg(*agg_exprs)
    )
    return stats.withColumns(
        {
            "count": coalesce("count", lit(0)),
            "first": col("first")[value_col],
            "last": col("last")[value_col],
        }
    )


def _effective_end() -> Column:
    """Return ``end``, or ``END_OF_TIME`` if it is null. An interval that ends before it starts is treated as empty."""
    return greatest("start", coalesce("end", timestamp_micros(lit(END_OF_TIME))))


def _join_overlapping_bins(
    intervals: DataFrame, bins: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each interval to the time ``bins`` it overlaps, using the day as an additional join key."""
    bins_per_day = DAY // BIN_SECONDS
    bin_ranges = bins.groupBy(*keys).agg(
        F.min("_cell").alias("_from"), F.max("_cell").alias("_to")
    )
    clipped = lookup_join(intervals, bin_ranges, keys).withColumns(
        {
            "_from": greatest("_from", time_slot("start", BIN_SECONDS)),
            "_to": least("_to", time_slot("end", BIN_SECONDS)),
        }
    )
    days = sequence(floor_div("_from", bins_per_day), floor_div("_to", bins_per_day))
    return (
        clipped.filter(col("_from") <= col("_to"))
        .withColumn("_day", explode(days))
        .join(
            bins.withColumn("_day", floor_div("_cell", bins_per_day)), [*keys, "_day"]
        )
        .filter(col("_cell").between(col("_from"), col("_to")))
        .drop("_from", "_to", "_day")
    )


def _compute_running_counts(
    events: DataFrame, intervals: DataFrame, keys: Sequence[str], counted: Column
) -> DataFrame:
    """Union events with distinct interval boundaries and add a time-ordered running ``_count`` of ``counted`` rows."""
    boundaries = intervals.select(
        *keys, explode(array("start", _effective_end())).alias("_time")
    ).distinct()
    timeline = events.withColumns(
        {"_time": col("ingest_time"), "_is_event": lit(True)}
    ).unionByName(
        boundaries.withColumn("_is_event", lit(False)), allowMissingColumns=True
    )
    order = ["_time", col("_is_event").cast("int"), "seq"]
    return scan_in_time(timeline, keys, order, _count=running_sum(counted.cast("int")))


def _with_boundary_counts(
    intervals: DataFrame, boundaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``_low`` and ``_high``, the running counts at each interval's start and end."""
    for name, boundary_time in (("_low", col("start")), ("_high", _effective_end())):
        counts = boundaries.select(*keys, "_time", col("_count").alias(name))
        intervals = intervals.withColumn("_time", boundary_time).join(
            counts, [*keys, "_time"], "left"
        )
    return intervals.drop("_time")


def _powers_of_two_up_to(limit: Column) -> Column:
    """Return an array of the powers of two from 1 to ``limit``."""
    exponents = sequence(lit(0), length(F.bin(limit)) - 1)
    return transform(
        exponents,
        lambda exponent: call_function("shiftleft", lit(1).cast("bigint"), exponent),
    )
