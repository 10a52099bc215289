"""Test how many rows jobs read, write and shuffle, using metrics from Spark's event log."""

import json
import tempfile
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    timestamp_millis,
    timestamp_seconds,
    unix_millis,
)

from quoteloom import schemas
from quoteloom.analytics.health import quote_staleness
from quoteloom.analytics.topics import first_quotes
from quoteloom.functions.quotes import encode_quote
from quoteloom.functions.summaries import encode_summary
from quoteloom.models.recommendations import Recommender, get_first_adds
from quoteloom.operators.scan import position, scan_in_time
from quoteloom.sources import files
from quoteloom.sources.keyed import KeyedTable, KeyOrder
from quoteloom.sources.log import PAGE_ROWS, CommitLog
from quoteloom.sources.tables import save_table, stream_table, table_path
from quoteloom.sources.topics import TopicFolder
from quoteloom.streaming.pages import ChartEditJob
from quoteloom.streaming.sessions import FeedSessionJob
from quoteloom.streaming.tail import TailJob
from tests.support import assert_rows_equal, timestamp_at, table


@pytest.fixture
def measured(spark, tmp_path):
    """Provide a context manager that counts the rows ``read``, ``written`` and ``shuffled`` inside it."""
    jvm, context = spark._jvm, spark._jsc.sc()
    metric_paths = {
        "read": ("Input Metrics", "Records Read"),
        "written": ("Output Metrics", "Records Written"),
        "shuffled": ("Shuffle Write Metrics", "Shuffle Records Written"),
    }

    @contextmanager
    def collect_metrics():
        log_dir = Path(tempfile.mkdtemp(dir=tmp_path))
        row_counts = Counter()
        log_conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "test", jvm.scala.Option.empty(), log_uri, log_conf
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield row_counts
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        for line in (log_dir / "test").read_text().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                row_counts.update(
                    {
                        name: task_metrics[group][metric]
                        for name, (group, metric) in metric_paths.items()
                    }
                )

    return collect_metrics


@pytest.mark.parametrize("order", ["time", "hash"])
def test_batch_io_does_not_scale_with_state_size(spark, folder, measured, order):
    def make_readings_df(start, end):
        return spark.range(start, end, numPartitions=1).selectExpr(
            "timestamp_millis(id) AS time", "1L AS count"
        )

    def sum_counts(df):
        return df.groupBy("time").agg(F.sum("count").alias("count"))

    run_metrics = []
    for state_size in (10_000, 1_000_000):
        key_order = (
            KeyOrder.by_time("time") if order == "time" else KeyOrder.by_hash("time")
        )
        state = KeyedTable(
            spark,
            f"{folder}/{state_size}",
            "time TIMESTAMP, count BIGINT",
            ["time"],
            compact_after=3,
            order=key_order,
        )
        state.upsert(make_readings_df(0, state_size), "load")
        with measured() as row_counts:
            for batch in range(5):
                state.fold(
                    make_readings_df(state_size - 1 + batch, state_size + 1 + batch),
                    sum_counts,
                    f"batch{batch}",
                )
        run_metrics.append(row_counts)
        assert state.superseded_folders()
        assert_rows_equal(
            state.matching(make_readings_df(state_size - 1, state_size + 9)).select(
                "count"
            ),
            [(2,)] * 5 + [(1,)],
        )
    small_metrics, large_metrics = run_metrics
    assert large_metrics["read"] <= 2 * small_metrics["read"] <= 25 * PAGE_ROWS
    assert large_metrics["written"] == small_metrics["written"] < 20


def test_tick_batch_skips_old_closed_sessions(spark, folder, measured):
    def make_ticks_df(*seconds):
        timestamp = timestamp_seconds(col("second"))
        seconds_df = spark.range(1).select(explode(lit(list(seconds))).alias("second"))
        return seconds_df.select(
            lit("AB").alias("symbol"),
            lit(1.0).alias("price"),
            timestamp.alias("trade_time"),
            timestamp.alias("ingest_time"),
        )

    job = FeedSessionJob(make_ticks_df(0), folder)
    timestamp_exprs = ["timestamp_seconds(id * 100)"] * 2
    job.sessions.upsert(
        spark.range(500_000, numPartitions=1)
        .selectExpr("'AB'", *timestamp_exprs, "1", *timestamp_exprs)
        .toDF(*job.sessions.columns),
        "load",
    )
    with measured() as row_counts:
        job.process(make_ticks_df(1, 49_999_901), "batch")
    assert row_counts["read"] < 50_000
    assert_rows_equal(job.sessions.written("batch").select("tick_count"), [(2,), (2,)])


def test_file_listing_does_not_scale_with_commit_history(spark, folder):
    state = KeyedTable(spark, folder, "id BIGINT", ["id"])
    for commit_index in range(50):
        state.log.mark(f"old{commit_index}")
    state.compact()

    listings = []
    original_list_names = files.list_names

    def spy_list_names(*args):
        listings.append(original_list_names(*args))
        return listings[-1]

    with patch.object(files, "list_names", spy_list_names):
        state.fold(spark.range(1), lambda df: df.distinct(), "new")
        assert list(map(len, state.live_folders())) == [2]
    assert len(listings) + sum(map(len, listings)) < 30
    assert len(CommitLog(spark, folder, "id BIGINT").commits()) == 52


def test_scan_reads_input_at_most_twice(spark, folder, measured):
    ticks_df = save_table(
        spark.range(100_000).selectExpr(
            "id % 3 AS key", "timestamp_millis(id) AS time"
        ),
        f"{folder}/ticks",
    )
    with measured() as row_counts:
        assert (
            scan_in_time(ticks_df, ["key"], ["time"], n=position())
            .agg(F.max("n"))
            .first()[0]
            == 33_334
        )
    assert row_counts["read"] < 201_000


def test_staleness_shuffles_each_tick_once(spark, folder, measured):
    timestamp_exprs = (
        "timestamp_seconds(id - id % 4) AS trade_time",
        "timestamp_seconds(id) AS ingest_time",
    )
    ticks_df = spark.range(40_000).selectExpr(
        "id AS seq", "'AB' AS symbol", "1D AS price", *timestamp_exprs
    )
    ticks_df = save_table(
        ticks_df.union(ticks_df.filter("seq % 100 = 0")), f"{folder}/ticks"
    )
    with measured() as row_counts:
        assert_rows_equal(
            quote_staleness(ticks_df).select("tick_count", "median_age", "p95_age"),
            [(40_000, 1.0, 3.0)],
        )
    assert row_counts["shuffled"] < 45_000


def test_edits_and_series_reuse_sorted_points(spark, folder, measured):
    batch_size = 20_000
    subscribers_df = table(
        spark, [(1, "desk", timestamp_at(0), None)], schemas.SUBSCRIBERS
    )
    timestamp = timestamp_millis(unix_millis(lit(timestamp_at(0))) + col("id"))
    message = encode_summary(
        lit("AB"), timestamp, timestamp, col("id").cast("double")
    ).cast("string")
    columns = {
        "seq": col("id"),
        "channel": lit("desk"),
        "message": message,
        "ingest_time": timestamp,
    }
    # Each batch reads its input once and its points twice. Later batches also look up stored series (twice) and earlier points.
    for batch, expected_scans in enumerate([3, 6]):
        messages_df = spark.range(
            batch * batch_size, (batch + 1) * batch_size
        ).withColumns(columns)
        messages_df.write.parquet(table_path(folder, "channel_messages"), mode="append")
        events = [
            (2 * batch + n, 1, "AB", action, timestamp_at(20 * batch))
            for n, action in enumerate(["remove", "add"])
        ]
        table(spark, events, schemas.WATCH_EVENTS).write.parquet(
            table_path(folder, "watch_events"), mode="append"
        )
        input_dfs = (
            stream_table(spark, folder, "channel_messages"),
            subscribers_df,
            stream_table(spark, folder, "watch_events"),
        )
        with measured() as row_counts:
            job = ChartEditJob(*input_dfs, f"{folder}/job").catch_up()
        assert row_counts["read"] < (expected_scans + 0.5) * batch_size
    assert_rows_equal(
        job.edits.read().select("seq", "dropped_points"), [(1, 0), (2, 100), (3, 0)]
    )
    assert_rows_equal(
        job.series.read().select("points.seq"),
        [(list(range(2 * batch_size - 100, 2 * batch_size)),)],
    )


def test_consumer_does_not_read_skipped_backlog(spark, folder, measured):
    topics = TopicFolder(spark, f"{folder}/topics", partitions=2)
    timestamp = timestamp_seconds("id")
    columns = {
        "topic": lit("t"),
        "ingest_time": timestamp,
        "payload": encode_quote(lit("AB"), "id", timestamp),
    }
    for label in ("older", "old"):
        topics.publish(spark.range(5_000).withColumns(columns), label)
    TailJob(topics, None, "reader", folder)
    topics.publish(spark.range(10).withColumns(columns), "new")
    with measured() as row_counts:
        restarted_job = TailJob(topics, None, "reader", folder).catch_up()
    assert row_counts["read"] < 100
    assert_rows_equal(
        restarted_job.quotes.read().select("price"), [(float(n),) for n in range(10)]
    )


def test_first_quotes_avoids_full_payload_scan(spark, folder, measured):
    timestamp = timestamp_seconds("id")
    columns = {
        "topic": lit("t"),
        "partition_id": lit(0),
        "msg_offset": col("id"),
        "ingest_time": timestamp,
    }
    messages_df = spark.range(400_000).withColumns(
        {**columns, "payload": encode_quote(lit("AB"), "id", timestamp)}
    )
    messages_df = save_table(messages_df, f"{folder}/topic")
    with measured() as row_counts:
        assert_rows_equal(first_quotes(messages_df).select("msg_offset"), [(0,)])
    # Allow one offset-only scan plus one Parquet page of full messages.
    assert row_counts["read"] < 400_000 + 25_000
