"""Cleanup of series that have no active subscribers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import element_at, size

from quoteloom.analytics.charts import SERIES
from quoteloom.analytics.watches import channel_demand, connected_subscribers
from quoteloom.streaming.series import SeriesTable


def delete_unwatched(
    table: SeriesTable, subscribers: DataFrame, watch_events: DataFrame, label: str
) -> DataFrame:
    """Delete series that no connected subscriber on their channel watches, and return a summary of each."""
    watched = channel_demand(watch_events, connected_subscribers(subscribers))
    table.delete(table.read().join(watched, list(SERIES), "left_anti"), label)
    # Compaction removes the deleted points from the table's active data directories.
    table.compact()
    latest_point = element_at("points", -1)
    return table.deleted(label).select(
        *SERIES,
        size("points").alias("point_count"),
        latest_point["seq"].alias("newest_seq"),
        latest_point["ingest_time"].alias("newest_time"),
    )
