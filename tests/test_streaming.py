"""Tests that streaming jobs produce the same results regardless of batch boundaries, crashes and restarts."""

import json
import random
import time
import uuid
from collections import Counter, defaultdict
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quoteloom import schemas
from quoteloom.analytics.charts import explode_series
from quoteloom.analytics.summaries import summarize_batch
from quoteloom.functions.quotes import decode_quotes
from quoteloom.functions.summaries import decode_summaries
from quoteloom.plans import jobs, sql, streams
from quoteloom.sources import files
from quoteloom.sources.channels import ChannelLog
from quoteloom.sources.replay import DailyReplay
from quoteloom.sources.tables import read_table, stream_table, table_path
from quoteloom.sources.topics import (
    QUOTE_TOPIC,
    SUMMARY_TOPIC,
    TopicFolder,
    open_quarantine_log,
)
from quoteloom.streaming.board import TickerBoardJob
from quoteloom.streaming.delivery import FanoutJob, RelayJob, build_single_route
from quoteloom.streaming.ingest import IngestJob
from quoteloom.streaming.job import PerBatchJob
from quoteloom.streaming.moves import PriceAlertJob, PriceChangeJob
from quoteloom.streaming.pages import ChartEditJob, WatchlistSeriesJob
from quoteloom.streaming.recovery import RecoveryJob
from quoteloom.streaming.series import SeriesJob
from quoteloom.streaming.sessions import FeedSessionJob
from quoteloom.streaming.storage import StorageJob
from quoteloom.streaming.summary import LiveSummaryJob, SummaryJob
from quoteloom.streaming.system import QuoteSystem
from quoteloom.streaming.tail import TailJob
from quoteloom.streaming.waits import FirstPointJob
from quoteloom.streaming.watchlists import WatchlistJob
from quoteloom.streaming.windows import ClosedWindowJob, SlidingAverageJob
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    timestamp_at,
    quote,
    to_sorted_rows,
    run_sql,
    summary,
    table,
    iso_timestamp_at,
)

NUM_CHUNKS = 3
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SIMULATED_CRASH_MESSAGE = "crash made up by the test"


def run_with_commit_failures(make_job):
    """Inject one failure per commit after its files are published, restarting the job until it succeeds."""
    original_publish = files.publish_folder
    failed_dirs = set()

    def publish_and_crash(spark, staging_dir, target_dir):
        original_publish(spark, staging_dir, target_dir)
        if target_dir not in failed_dirs:
            failed_dirs.add(target_dir)
            raise RuntimeError(SIMULATED_CRASH_MESSAGE)

    with patch.object(files, "publish_folder", publish_and_crash):
        for crash_count in range(20):
            try:
                job = make_job().catch_up()
            except (StreamingQueryException, RuntimeError) as error:
                assert SIMULATED_CRASH_MESSAGE in str(error)
            else:
                assert crash_count > 0
                return job
    raise AssertionError("the job keeps writing the same batch")


class IncrementalFeed:
    """Simulate streaming input by writing source tables to a landing directory in chunks."""

    def __init__(self, spark, data_dir: str, folder: Path):
        self.spark, self.data_dir = spark, data_dir
        self.inbox = str(folder / "inbox")
        self.work = str(folder / "work")

    def stream(self, table_name):
        return stream_table(self.spark, self.inbox, table_name)

    def topics(self, table_name="quote_topic"):
        return TopicFolder(self.spark, table_path(self.inbox, table_name))

    def whole(self, table_name):
        return read_table(self.spark, self.data_dir, table_name)

    def expected(self, statement):
        return run_sql(statement, self.data_dir)

    def land(self, table_name, rows):
        rows = (
            make_arrow_table(rows, schemas.TABLE_SCHEMAS[table_name])
            if isinstance(rows, list)
            else rows
        )
        folder = Path(table_path(self.inbox, table_name))
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, folder / "_landing")
        (folder / "_landing").rename(folder / f"{uuid.uuid4().hex}.parquet")

    def drive(self, make_job, *table_names, in_time_order=False):
        """Write the tables in chunks and run a new job for each, injecting commit failures on the second chunk."""
        chunks = {
            table_name: self._pieces(table_name, in_time_order)
            for table_name in table_names
        }
        for index in range(NUM_CHUNKS):
            for table_name in table_names:
                self.land(table_name, chunks[table_name][index])
            job = (
                run_with_commit_failures(make_job)
                if index == 1
                else make_job().catch_up()
            )
        return job

    def _pieces(self, table_name, in_time_order):
        rows = pq.read_table(table_path(self.data_dir, table_name))
        if in_time_order:
            ranks = pc.rank(rows["ingest_time"], tiebreaker="min").to_pylist()
            chunk_ids = [(rank - 1) * NUM_CHUNKS // len(rows) for rank in ranks]
        else:
            chunk_ids = random.Random(3).choices(range(NUM_CHUNKS), k=len(rows))
        return [
            rows.filter([chunk_id == index for chunk_id in chunk_ids])
            for index in range(NUM_CHUNKS)
        ]


@pytest.fixture
def feed(spark, odd_data, tmp_path):
    return IncrementalFeed(spark, odd_data, tmp_path)


@pytest.fixture
def target(spark, tmp_path):
    return TopicFolder(spark, str(tmp_path / "target"))


def test_ingest(spark, feed, target):
    landing_dir = table_path(feed.inbox, "quote_responses")
    job = feed.drive(
        lambda: IngestJob(spark, landing_dir, target, feed.work), "quote_responses"
    )
    published_df = target.read().select(
        "source_id", "topic", "ingest_time", "msg_key", "payload"
    )
    expected_sql = """SELECT DISTINCT poll_id, coalesce(topic, 'stock'), finished_at, NULL, encode(response)
                  FROM quote_responses WHERE response <> ''"""
    assert_rows_equal(published_df, to_sorted_rows(feed.expected(expected_sql)))
    failed_polls_sql = (
        "SELECT DISTINCT * FROM quote_responses WHERE coalesce(response, '') = ''"
    )
    assert_rows_equal(job.failed_polls.read(), feed.expected(failed_polls_sql))

    partition_offsets = defaultdict(list)
    for topic, partition, offset in to_sorted_rows(
        target.read().select("topic", "partition_id", "msg_offset")
    ):
        partition_offsets[topic, partition].append(offset)
    assert all(
        offsets == list(range(len(offsets))) for offsets in partition_offsets.values()
    )


@pytest.mark.parametrize("by_symbol", [True, False])
def test_summary(feed, target, by_symbol):
    def make_job():
        return SummaryJob(
            feed.topics(),
            QUOTE_TOPIC,
            target,
            SUMMARY_TOPIC,
            feed.work,
            by_symbol=by_symbol,
        )

    job = feed.drive(make_job, "quote_topic")
    expected_sql = (
        jobs.SYMBOL_SUMMARY_JOB_SQL if by_symbol else jobs.BATCH_SUMMARY_JOB_SQL
    )
    assert_rows_equal(
        job.published(with_counts=not by_symbol), feed.expected(expected_sql)
    )
    counts_by_key = Counter(
        key for (key,) in to_sorted_rows(target.read().select("msg_key"))
    )
    assert (
        len(counts_by_key) == job.totals.read().count()
        and counts_by_key.total() == job.totals.log.read().count()
    )
    rejected_sql = f"""SELECT msg_offset, partition_id, topic, ingest_time, msg_key, payload, reason
                  FROM {sql.DECODED_MESSAGES} WHERE topic = 'stock-price' AND reason IS NOT NULL"""
    assert_rows_equal(job.quarantine.read(), feed.expected(rejected_sql))


def test_window_is_published_once_and_updated_only_by_late_quote(spark, feed, target):
    def make_job():
        source = TopicFolder(
            spark, table_path(feed.inbox, "quote_topic"), files_per_batch=1
        )
        return SummaryJob(
            source, QUOTE_TOPIC, target, SUMMARY_TOPIC, f"{feed.work}/summary"
        )

    def write_quotes(*quotes):
        feed.land(
            "quote_topic",
            [
                (price, 0, QUOTE_TOPIC, timestamp_at(second), None, quote("AB", price))
                for second, price in quotes
            ],
        )
        # The file source processes files in modification time order.
        time.sleep(0.02)

    def read_summaries():
        return decode_summaries(target.read()).select("last_sample_time", "average")

    write_quotes((0, 10))
    write_quotes((4, 20), (5, 30))
    write_quotes((9, 50))
    run_with_commit_failures(make_job)
    assert_rows_equal(
        read_summaries(), [(iso_timestamp_at(5), 15.0), (iso_timestamp_at(10), 40.0)]
    )
    write_quotes((1, 60))
    make_job().catch_up()
    assert_rows_equal(
        read_summaries(),
        [
            (iso_timestamp_at(5), 15.0),
            (iso_timestamp_at(10), 40.0),
            (iso_timestamp_at(5), 30.0),
        ],
    )

    channels = ChannelLog(spark, f"{feed.work}/channels")
    RelayJob(
        target,
        build_single_route(spark, SUMMARY_TOPIC, "desk"),
        channels,
        f"{feed.work}/relay",
    ).catch_up()
    feed.land("watch_events", [(0, 1, "AB", "add", timestamp_at(0))])
    subscribers_df = table(
        spark, [(1, "desk", timestamp_at(0), None)], schemas.SUBSCRIBERS
    )
    series_job = WatchlistSeriesJob(
        channels.subscribe(),
        subscribers_df,
        feed.stream("watch_events"),
        f"{feed.work}/charts",
    )
    assert_rows_equal(
        series_job.catch_up().series.read().select("points.x", "points.y"),
        [([timestamp_at(5), timestamp_at(10)], [30.0, 40.0])],
    )


def test_summary_includes_duplicate_quotes_and_uses_first_message_trade_time(
    feed, target
):
    quotes = [
        (0, "AB", 143.5, -2),
        (1, "AB", 143.5, -2),
        (2, "CD", 920, 1),
        (4.9, "AB", 144.25, 3),
        (5, "CD", 921, 4),
    ]
    messages = [
        (n, 0, QUOTE_TOPIC, timestamp_at(second), None, quote(*fields))
        for n, (second, *fields) in enumerate(quotes)
    ]
    feed.land("quote_topic", messages)
    per_symbol_job = SummaryJob(
        feed.topics(), QUOTE_TOPIC, target, "each", f"{feed.work}/each"
    ).catch_up()
    assert_rows_equal(
        per_symbol_job.published(),
        [
            ("AB", iso_timestamp_at(-2), iso_timestamp_at(5), 143.75),
            ("CD", iso_timestamp_at(1), iso_timestamp_at(5), 920.0),
            ("CD", iso_timestamp_at(4), iso_timestamp_at(10), 921.0),
        ],
    )
    all_symbols_job = SummaryJob(
        feed.topics(),
        QUOTE_TOPIC,
        target,
        "mixed",
        f"{feed.work}/mixed",
        by_symbol=False,
    ).catch_up()
    assert_rows_equal(
        all_symbols_job.published(),
        [
            ("AB", iso_timestamp_at(-2), iso_timestamp_at(5), 337.8125),
            ("CD", iso_timestamp_at(4), iso_timestamp_at(10), 921.0),
        ],
    )


def test_live_summary_aggregates_per_batch_and_uses_processing_time(feed, target):
    start_time = datetime.now(UTC).replace(microsecond=0)
    for prices in ([1, 3], ["broken"], [10]):
        feed.land(
            "quote_topic",
            [
                (n, 0, QUOTE_TOPIC, timestamp_at(n * 999), None, quote("AB", p))
                for n, p in enumerate(prices)
            ],
        )
        run_with_commit_failures(
            lambda: LiveSummaryJob(
                feed.topics(), QUOTE_TOPIC, target, SUMMARY_TOPIC, feed.work
            )
        )
    summaries = [
        json.loads(payload)
        for _, payload in to_sorted_rows(target.read().select("ingest_time", "payload"))
    ]
    assert [message["average"] for message in summaries] == [2.0, 10.0]
    assert all(
        start_time <= datetime.fromisoformat(m["last_sample_time"]) <= datetime.now(UTC)
        for m in summaries
    )


def test_live_summary_skips_backlog_and_emits_per_trigger(feed, target):
    feed.land(
        "quote_topic", [(0, 0, QUOTE_TOPIC, timestamp_at(0), None, quote("AB", 1_000))]
    )
    job = LiveSummaryJob(
        feed.topics().from_newest(feed.work),
        QUOTE_TOPIC,
        target,
        SUMMARY_TOPIC,
        feed.work,
    )
    query = job.start("100 milliseconds")
    try:
        for prices in ([1, 3], [10], [20, 40]):
            feed.land(
                "quote_topic",
                [
                    (price, 0, QUOTE_TOPIC, EPOCH, None, quote("AB", price))
                    for price in prices
                ],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert [
        json.loads(row[1])["average"]
        for row in to_sorted_rows(target.read().select("ingest_time", "payload"))
    ] == [2, 10, 30]


def test_consumer_keeps_starting_offsets_when_restarted_before_first_message(feed):
    def make_message(offset, partition, ingest_time=EPOCH, price=1):
        return offset, partition, QUOTE_TOPIC, ingest_time, None, quote("AB", price)

    def make_consumer(name):
        return TailJob(feed.topics(), None, name, feed.work)

    feed.land("quote_topic", [make_message(7, 0, timestamp_at(99))])
    make_consumer("early")
    feed.land(
        "quote_topic",
        [
            make_message(8, 0),
            make_message(9, 0, timestamp_at(1), "broken"),
            make_message(0, 1),
        ],
    )
    make_consumer("late").catch_up()
    feed.land("quote_topic", [make_message(1, 1, timestamp_at(2))])
    early_job = run_with_commit_failures(lambda: make_consumer("early"))
    late_job = make_consumer("late").catch_up()
    assert_rows_equal(
        early_job.report(timestamp_at(0)).drop("topic"),
        [("early", 0, 7, 2, 1, 1, 8, 9), ("early", 1, None, 2, 1, 2, 0, 1)],
    )
    assert_rows_equal(
        late_job.report(timestamp_at(0)).drop("topic"),
        [("late", 0, 9, 0, 0, 0, None, None), ("late", 1, 0, 1, 0, 1, 1, 1)],
    )


@pytest.mark.parametrize(
    ("backlog", "received"),
    [
        ([], []),
        ([(1, 0, "t")] * 2, []),
        ([(1, 0, "t"), (2, 0, None), (3, None, "t"), (None, 1, "t")], [2, 3, None]),
    ],
)
def test_consumer_skips_only_messages_covered_by_starting_offsets(
    feed, backlog, received
):
    # The (offset, partition, topic) positions are synthetic and include nulls and duplicates.
    def make_messages(positions):
        return [(*position, EPOCH, None, quote("AB", 1)) for position in positions]

    def commit_messages(positions, label):
        topics.log.append(
            table(
                feed.spark,
                [(*row, None) for row in make_messages(positions)],
                topics.log.schema,
            ),
            label,
        )

    topics = feed.topics()
    commit_messages(backlog, "backlog")
    TailJob(topics, None, "reader", feed.work).catch_up()
    commit_messages([*backlog[:1], (7, 0, "t"), (7, 0, "t"), (0, 0, "new")], "appended")
    feed.land("quote_topic", make_messages([(8, 0, "t")]))
    job = TailJob(feed.topics(), None, "reader", feed.work).catch_up()
    assert_rows_equal(
        job.quotes.read().select("msg_offset"),
        [(offset,) for offset in [0, 7, 7, 8, *received]],
    )


def test_recovery_publishes_once_and_preserves_unrecoverable_payloads(
    spark, feed, target
):
    rejected_rows = [
        (n, 0, "stock", timestamp_at(n), None, quote("AB", price), "bad_price")
        for n, price in enumerate(["1,000", "1,0"])
    ]
    source = open_quarantine_log(spark, feed.inbox)
    source.append(table(spark, rejected_rows, source.schema), "load")
    job = run_with_commit_failures(
        lambda: RecoveryJob(source, target, QUOTE_TOPIC, feed.work)
    ).catch_up()
    assert_rows_equal(
        decode_quotes(target.read()).select("topic", "ingest_time", "price", "reason"),
        [(QUOTE_TOPIC, timestamp_at(0), 1e3, None)],
    )
    assert_rows_equal(job.quarantine.read(), rejected_rows[1:])
    expected_outcomes = [
        (0, "bad_price", None, "AB", 1e3, timestamp_at(0)),
        (1, "bad_price", "bad_price", None, None, None),
    ]
    assert_rows_equal(
        job.outcomes.read().drop("topic", "partition_id"), expected_outcomes
    )


def test_storage(feed):
    job = feed.drive(
        lambda: StorageJob(
            feed.topics(), QUOTE_TOPIC, "storage_test", "stock", feed.work
        ),
        "quote_topic",
    )
    assert_rows_equal(job.catalog.read(), feed.expected(jobs.PRICE_STORAGE_JOB_SQL))
    feed.land(
        "quote_topic",
        pq.read_table(table_path(feed.data_dir, "quote_topic")).slice(0, 500),
    )
    assert_rows_equal(
        job.catch_up().catalog.read(), feed.expected(jobs.PRICE_STORAGE_JOB_SQL)
    )


def test_relay(spark, feed):
    channels = ChannelLog(spark, f"{feed.work}/channels")
    routes_df = feed.whole("relay_routes")
    feed.drive(
        lambda: RelayJob(feed.topics("summary_topic"), routes_df, channels, feed.work),
        "summary_topic",
    )
    published_df = (
        channels.read()
        .withColumn("message_hex", F.hex("payload"))
        .drop("payload", "msg_key")
    )
    assert_rows_equal(published_df, feed.expected(jobs.CHANNEL_RELAY_JOB_SQL))


def test_fanout(feed):
    subscribers_df = feed.whole("subscribers")
    job = feed.drive(
        lambda: FanoutJob(feed.stream("channel_messages"), subscribers_df, feed.work),
        "channel_messages",
    )
    assert_rows_equal(job.accounts(), feed.expected(jobs.CHANNEL_FANOUT_JOB_SQL))


def test_watchlist_series(feed):
    def make_job():
        side_inputs = feed.whole("subscribers"), feed.stream("watch_events")
        return WatchlistSeriesJob(
            feed.stream("channel_messages"), *side_inputs, feed.work
        )

    job = feed.drive(make_job, "channel_messages", "watch_events")
    points_df = explode_series(job.series.read()).select(
        "subscriber_id", "symbol", "point_no", "x", "y"
    )
    assert_rows_equal(points_df, feed.expected(jobs.WATCHLIST_SERIES_JOB_SQL))
    malformed_sql = f"SELECT * FROM channel_messages ANTI JOIN {sql.POINTS} USING (seq)"
    assert_rows_equal(job.unreadable.read(), feed.expected(malformed_sql))


def test_edits_apply_on_idle_channel_and_re_adding_does_not_restore_points(spark, feed):
    symbols = ["KEPT", "GONE", "BACK"]
    subscribers_df = table(
        spark, [(1, "desk", timestamp_at(0), None)], schemas.SUBSCRIBERS
    )
    Path(table_path(feed.inbox, "channel_messages")).mkdir(parents=True)

    def make_job():
        return ChartEditJob(
            feed.stream("channel_messages"),
            subscribers_df,
            feed.stream("watch_events"),
            feed.work,
            length=2,
        )

    def write_messages(*seconds):
        pairs = [(second, symbol) for second in seconds for symbol in symbols]
        feed.land(
            "channel_messages",
            [
                (10 * s + n, "desk", summary(symbol, s, s), timestamp_at(s))
                for n, (s, symbol) in enumerate(pairs)
            ],
        )

    def read_series(job):
        return job.series.read().select("symbol", "points.y")

    feed.land(
        "watch_events",
        [(n, 1, symbol, "add", timestamp_at(0)) for n, symbol in enumerate(symbols)],
    )
    assert_rows_equal(
        read_series(make_job().catch_up()), [(symbol, []) for symbol in symbols]
    )
    write_messages(1, 2, 3)
    edits = [("BACK", "remove"), ("BACK", "add"), ("KEPT", "add"), ("kept", "add")]
    feed.land(
        "watch_events",
        [
            (n, 1, symbol, action, timestamp_at(3))
            for n, (symbol, action) in enumerate(edits, 10)
        ],
    )
    remaining_series = [("KEPT", [2.0, 3.0]), ("BACK", [3.0]), ("kept", [])]
    assert_rows_equal(
        read_series(make_job().catch_up()), [*remaining_series, ("GONE", [2.0, 3.0])]
    )
    feed.land("watch_events", [(20, 1, "GONE", "remove", timestamp_at(4))])
    job = run_with_commit_failures(make_job)
    assert_rows_equal(read_series(job), remaining_series)
    expected_counts = [
        (0, 0, 1, 0),
        (1, 0, 2, 0),
        (2, 0, 3, 0),
        (10, 2, 2, 4),
        (11, 0, 3, 4),
        (13, 0, 4, 4),
        (20, 2, 3, 3),
    ]
    assert_rows_equal(
        job.edits.read().select("seq", "dropped_points", "series_count", "point_count"),
        expected_counts,
    )


def test_edits_handle_null_keys_duplicate_rows_and_late_add(spark, feed):
    subscribers = [
        (1, "desk", timestamp_at(0), None),
        (2, None, timestamp_at(0), None),
        (3, "desk", timestamp_at(0), None),
        (4, "desk", timestamp_at(0), None),
    ]
    subscribers = table(spark, subscribers, schemas.SUBSCRIBERS)

    def run_batch(seconds, events):
        # The messages with null payloads are synthetic test cases.
        payloads = [(s, summary("AB", s, s)) for s in seconds] + [
            (s + 100, None) for s in seconds
        ]
        feed.land(
            "channel_messages",
            [(s, "desk", payload, timestamp_at(s)) for s, payload in payloads],
        )
        feed.land("watch_events", events)
        return ChartEditJob(
            feed.stream("channel_messages"),
            subscribers,
            feed.stream("watch_events"),
            feed.work,
        ).catch_up()

    watchlist_entries = [(1, "AB"), (1, ""), (1, None), (2, "AB"), (9, "AB")]
    run_batch(
        [1, 2],
        [
            (n, *entry, "add", timestamp_at(0))
            for n, entry in enumerate(watchlist_entries)
        ]
        * 2,
    )
    run_batch(
        [4, 4],
        [
            (10, 3, "AB", "add", timestamp_at(3)),
            (11, 1, "", "remove", timestamp_at(3)),
            (12, 2, "AB", "remove", timestamp_at(5)),
        ],
    )
    job = run_batch([], [(20, 4, "AB", "add", timestamp_at(2))])
    expected_series = [(1, [1.0, 2.0, 4.0]), (3, [4.0]), (4, [2.0, 4.0])]
    assert_rows_equal(
        job.series.read().select("subscriber_id", "points.y"), expected_series
    )
    expected_counts = [
        (0, 0, 1, 0),
        (1, 0, 2, 0),
        (3, 0, 1, 0),
        (10, 0, 1, 0),
        (11, 0, 1, 2),
        (12, 0, 0, 0),
        (20, 0, 1, 0),
    ]
    assert_rows_equal(
        job.edits.read().select("seq", "dropped_points", "series_count", "point_count"),
        expected_counts,
    )


def test_system_end_to_end(spark, feed):
    def make_system():
        return QuoteSystem(
            spark, feed.topics(), QUOTE_TOPIC, "system_test", "stock", feed.work
        )

    system = feed.drive(make_system, "quote_topic")
    points_df = explode_series(system.charts(feed.whole("watch_events"))).select(
        "symbol", "point_no", "x", "y"
    )
    assert_rows_equal(points_df, feed.expected(jobs.QUOTES_TO_CHART_JOB_SQL))
    assert_rows_equal(
        system.storage.catalog.read(), feed.expected(jobs.PRICE_STORAGE_JOB_SQL)
    )


def test_live_system_updates_chart_point_and_stops_all_queries(spark, feed):
    system = QuoteSystem(
        spark, feed.topics(), QUOTE_TOPIC, "live_test", "stock", feed.work
    )
    with system.running("200 milliseconds") as queries:
        for offset, (price, mean) in enumerate([(10, 10.0), (20, 15.0)]):
            feed.land(
                "quote_topic",
                [
                    (
                        offset,
                        0,
                        QUOTE_TOPIC,
                        timestamp_at(offset),
                        None,
                        quote("AB", price),
                    )
                ],
            )
            for query in queries:
                query.processAllAvailable()
                system.summary.flush_if_idle(0)
            assert_rows_equal(
                system.charting.series.read().select("symbol", "points.y"),
                [("AB", [mean])],
            )
            assert_rows_equal(
                system.storage.catalog.read(), [("AB", timestamp_at(0), float(price))]
            )
    assert not spark.streams.active


def test_closed_windows(feed):
    job = feed.drive(
        lambda: ClosedWindowJob(feed.stream("ticks"), feed.work),
        "ticks",
        in_time_order=True,
    )
    assert_rows_equal(
        job.windows.read(), feed.expected(streams.STREAM_CLOSED_WINDOWS_SQL)
    )


def test_closed_window_drops_late_ticks(feed):
    for batch in ([(1, 10)], [(8, 20), (3, 30)], [(20, 40)], [(21, 50)], [(2, 1_000)]):
        feed.land(
            "ticks",
            [
                (second, "AB", price, timestamp_at(0), timestamp_at(second))
                for second, price in batch
            ],
        )
        job = ClosedWindowJob(feed.stream("ticks"), feed.work).catch_up()
    assert_rows_equal(
        job.windows.read(),
        [("AB", timestamp_at(5), 2, 20.0), ("AB", timestamp_at(10), 1, 20.0)],
    )


def test_per_batch_function(feed):
    replay = DailyReplay(feed.whole("ticks"), "ingest_time", feed.inbox)
    for _ in replay.release():
        job = run_with_commit_failures(
            lambda: PerBatchJob(replay.stream(), summarize_batch, feed.work)
        )
    feed.land("ticks", [(-1, "", 1.0, timestamp_at(0), timestamp_at(10**6))])
    assert_rows_equal(
        job.catch_up().results.read(), feed.expected(streams.STREAM_BATCH_SUMMARY_SQL)
    )


def test_sliding_average(feed):
    job = feed.drive(
        lambda: SlidingAverageJob(feed.stream("ticks"), feed.work), "ticks"
    )
    assert_rows_equal(job.averages(), feed.expected(streams.STREAM_SLIDING_AVERAGE_SQL))


def test_series(feed):
    job = feed.drive(
        lambda: SeriesJob(feed.stream("channel_messages"), feed.work),
        "channel_messages",
    )
    points_df = explode_series(job.series.read()).select(
        "channel", "symbol", "point_no", "seq", "x", "y", "seen_count"
    )
    assert_rows_equal(points_df, feed.expected(streams.STREAM_SERIES_STATE_SQL))


def test_watchlists(feed):
    job = feed.drive(
        lambda: WatchlistJob(feed.stream("watch_events"), feed.work), "watch_events"
    )
    assert_rows_equal(job.numbered(), feed.expected(streams.STREAM_WATCHLIST_STATE_SQL))


def test_ticker_board(feed):
    job = feed.drive(lambda: TickerBoardJob(feed.stream("ticks"), feed.work), "ticks")
    assert_rows_equal(job.quotes(), feed.expected(streams.STREAM_TICKER_BOARD_SQL))


def test_price_changes(feed):
    job = feed.drive(
        lambda: PriceChangeJob(feed.stream("ticks"), feed.work),
        "ticks",
        in_time_order=True,
    )
    feed.land("ticks", pq.read_table(table_path(feed.data_dir, "ticks")))
    assert_rows_equal(
        job.catch_up().moves.read(), feed.expected(streams.STREAM_PRICE_CHANGES_SQL)
    )


def test_price_alerts(feed):
    job = feed.drive(
        lambda: PriceAlertJob(feed.stream("ticks"), feed.work),
        "ticks",
        in_time_order=True,
    )
    assert_rows_equal(job.moves.read(), brute_force.price_alerts(feed.data_dir))


def test_feed_sessions(feed):
    job = feed.drive(lambda: FeedSessionJob(feed.stream("ticks"), feed.work), "ticks")
    assert_rows_equal(job.report(), feed.expected(streams.STREAM_FEED_SESSIONS_SQL))


def test_first_point_wait(feed):
    def make_job():
        inputs = (
            feed.stream("watch_events"),
            feed.stream("channel_messages"),
            feed.whole("subscribers"),
        )
        return FirstPointJob(*inputs, feed.work)

    job = feed.drive(make_job, "watch_events", "channel_messages")
    assert_rows_equal(
        job.waits.read().drop("event_time", "channel"),
        feed.expected(streams.STREAM_FIRST_POINT_WAIT_SQL),
    )
