"""Skew-tolerant equi-joins and the as-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when, xxhash64

from quoteloom.functions.columns import ColumnOrName, as_column
from quoteloom.functions.ticks import ARRIVAL_ORDER
from quoteloom.operators.scan import last_non_null, scan_in_time


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a ``lookup_df`` that was aggregated by the join keys.

    Spark broadcasts the lookup table if its size is below the broadcast threshold, and otherwise splits
    the skewed partitions of ``df``. Skew join optimization requires both sides to come directly from
    a shuffle, so the lookup table is repartitioned to avoid reusing its aggregation's partitioning.
    """
    return df.join(lookup_df.repartition(xxhash64(*keys)), list(keys), how)


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    forward: bool = False,
    **values: ColumnOrName,
) -> DataFrame:
    """Add to each probe row the ``values`` of its key's latest event at or before its timestamp ``at``.

    If ``forward`` is set, match the first event at or after that timestamp instead. Events are ordered
    by ``(ingest_time, seq)``. Unmatched probe rows get nulls. Both sides are unioned into one ordered
    scan, so the cost scales with the sum of their sizes rather than the product.
    """
    event = struct(
        *[as_column(value).alias(name) for name, value in values.items()]
    ).alias("_event")
    event_rows = events.select(*keys, *ARRIVAL_ORDER, event)
    probe_rows = probes.select(
        *keys, col(at).alias("ingest_time"), struct("*").alias("_probe")
    )
    is_probe = col("_probe").isNotNull()
    # In either direction, scan probe rows after events with the same timestamp so that exact matches are included.
    tiebreaker = when(is_probe, -1 if forward else 1).otherwise(0)
    matched = scan_in_time(
        event_rows.unionByName(probe_rows, allowMissingColumns=True),
        keys,
        order=["ingest_time", tiebreaker, "seq"],
        backwards=forward,
        _event=last_non_null("_event"),
    )
    return matched.filter(is_probe).select("_probe.*", "_event.*")
