"""Tests for commit logs, keyed tables, topics, channels and scratch tables."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, sort_array, struct

from quoteloom import schemas
from quoteloom.maintenance.prices import compact_tick_log
from quoteloom.maintenance.retention import TieredHistory
from quoteloom.sources import files
from quoteloom.sources.channels import (
    RELAYED_SCHEMA,
    ChannelLog,
    ExternalChannels,
    open_channels,
)
from quoteloom.sources.keyed import KeyedTable
from quoteloom.sources.log import CommitLog, Partitioning
from quoteloom.sources.prices import PriceCatalog, PriceTable
from quoteloom.sources.replay import DailyReplay
from quoteloom.sources.scratch import materialize, scratch_scope, get_shared_folder
from quoteloom.sources.tables import save_table
from quoteloom.sources.topics import (
    TopicFolder,
    from_kafka_records,
    get_latest_per_key,
    open_topics,
    to_kafka_records,
)
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    to_sorted_rows,
    settings_of,
    table,
)

SECONDS_PER_DAY = 86_400
READINGS_SCHEMA = "name STRING, time TIMESTAMP, value INT"
UNSENT_MESSAGES_SCHEMA = "topic STRING, ingest_time TIMESTAMP, payload BINARY, msg_key BINARY, source_id BIGINT"


class TestCommitLog:
    def test_append_is_idempotent_per_label(self, spark, folder):
        log = CommitLog(spark, folder, "id BIGINT")
        assert_rows_equal(log.read(), [])
        for label, count in (("first", 2), ("first", 5), ("second_one", 1)):
            log.append(spark.range(count), label)
        assert_rows_equal(log.read(), [(0,), (0,), (1,)])
        assert_rows_equal(log.read("second_one"), [(0,)])
        assert spark.read.parquet(folder).count() == 3

    def test_failed_write_commits_no_rows(self, spark, folder):
        log = CommitLog(spark, folder, "id BIGINT")
        failing_df = spark.range(100).selectExpr(
            "if(id < 99, id, raise_error('made up for the test')) AS id"
        )
        with pytest.raises(PySparkException):
            log.append(failing_df, "load")
        assert_rows_equal(log.read(), [])
        log.append(spark.range(1), "load")
        assert_rows_equal(log.read(), [(0,)])

    def test_partial_commit_is_invisible_until_retry_succeeds(self, spark, folder):
        def move_one_file_and_crash(_, staging_dir, target_dir):
            Path(target_dir).mkdir()
            first_file = min(Path(staging_dir).glob("part-*"))
            first_file.rename(Path(target_dir) / first_file.name)
            raise OSError("crash made up by the test")

        with patch.object(
            files, "publish_folder", move_one_file_and_crash
        ), pytest.raises(OSError, match="made up"):
            CommitLog(spark, folder, "id BIGINT").append(
                spark.range(4, numPartitions=4), "load"
            )
        log = CommitLog(spark, folder, "id BIGINT")
        assert_rows_equal(log.read(), [])
        log.append(spark.range(4), "load")
        assert_rows_equal(log.read(), zip(range(4)))
        assert spark.read.parquet(folder).count() == 4

    def test_rejects_path_traversal_in_label(self, spark, folder):
        with pytest.raises(ValueError, match="label"):
            CommitLog(spark, folder, "id BIGINT").append(spark.range(1), "../elsewhere")


class TestKeyedTable:
    @pytest.fixture
    def readings(self, spark, folder):
        by_date = Partitioning.by_date("day", "time")
        readings = KeyedTable(
            spark, folder, READINGS_SCHEMA, ["name", "time"], by_date, compact_after=3
        )
        readings.upsert(
            table(
                spark,
                [
                    ("a", timestamp_at(0), 1),
                    ("b", timestamp_at(0), 1),
                    ("a", timestamp_at(SECONDS_PER_DAY), 1),
                ],
                READINGS_SCHEMA,
            ),
            "start",
        )
        return readings

    def test_compaction_preserves_upserts_and_deletes(self, spark, readings):
        readings.delete(readings.read().filter("name = 'b'"), "delete")
        for value in (2, 3, 4):
            readings.upsert(
                table(spark, [("a", timestamp_at(0), value)], READINGS_SCHEMA),
                f"set{value}",
            )
        expected = [("a", timestamp_at(0), 4), ("a", timestamp_at(SECONDS_PER_DAY), 1)]
        assert_rows_equal(readings.read(), expected)
        assert sorted(map(len, readings.live_folders())) == [1, 3]

        readings.compact()
        assert_rows_equal(readings.read(), expected)
        assert (
            "Exchange"
            not in readings.read()._jdf.queryExecution().executedPlan().toString()
        )
        assert all(
            path.endswith("2024-03-05") and Path(path).is_dir()
            for path in readings.superseded_folders()
        )

    def test_partial_compaction_preserves_deletes_against_older_commit(
        self, spark, folder
    ):
        def open_table():
            return KeyedTable(spark, folder, "id BIGINT", ["id"], compact_after=2)

        keyed_table = open_table()
        keyed_table.upsert(spark.range(50_000), "load")
        for row_id in range(4):
            keyed_table.delete(
                spark.range(row_id, row_id + 1, numPartitions=1), f"delete{row_id}"
            )
        assert keyed_table.live_folders() == open_table().live_folders()
        assert (
            keyed_table.live_folders()[0][0].endswith("_load")
            and keyed_table.superseded_folders()
        )
        assert_rows_equal(
            open_table().read().agg(F.min("id"), F.count("*")), [(4, 49_996)]
        )

    def test_matching_prunes_partitions_by_lookup_key(self, spark, readings):
        matched_df = readings.matching(
            table(spark, [("a", timestamp_at(SECONDS_PER_DAY), 0)], READINGS_SCHEMA)
        )
        assert_rows_equal(matched_df, [("a", timestamp_at(SECONDS_PER_DAY), 1)])
        assert all("day=2024-03-06" in path for path in matched_df.inputFiles())
        assert readings.read([date(2024, 3, 5)]).count() == 2

    def test_fold_is_idempotent_per_label(self, spark, readings):
        def sum_by_key(df):
            return df.groupBy("name", "time").agg(F.sum("value").alias("value"))

        for _ in range(2):
            readings.fold(
                table(
                    spark,
                    [("a", timestamp_at(0), 5), ("c", timestamp_at(0), 5)],
                    READINGS_SCHEMA,
                ),
                sum_by_key,
                "more",
            )
        assert_rows_equal(
            readings.read(),
            [
                ("a", timestamp_at(0), 6),
                ("a", timestamp_at(SECONDS_PER_DAY), 1),
                ("b", timestamp_at(0), 1),
                ("c", timestamp_at(0), 5),
            ],
        )


class TestPriceTable:
    TICKS = (
        (0, "AB", 143.5, timestamp_at(-2), timestamp_at(0)),
        (3, "AB", 144.25, timestamp_at(3), timestamp_at(4.999)),
        (5, "AB", 143.65, timestamp_at(3), timestamp_at(6)),
        (6, "AB", float("nan"), timestamp_at(3), timestamp_at(7)),
        (7, "CD", 920.0, timestamp_at(SECONDS_PER_DAY), timestamp_at(SECONDS_PER_DAY)),
    )
    PRICES = (
        ("AB", timestamp_at(-2), 143.5),
        ("AB", timestamp_at(3), 143.64999389648438),
        ("CD", timestamp_at(SECONDS_PER_DAY), 920.0),
    )

    def test_compaction_handles_out_of_order_and_duplicate_batches(self, spark, folder):
        prices = PriceTable(spark, folder)
        for n, batch in enumerate([self.TICKS[2:], self.TICKS[:2], self.TICKS[1:2]]):
            compact_tick_log(prices, table(spark, batch, schemas.TICKS), f"piece{n}")
        assert_rows_equal(prices.prices(), self.PRICES, tolerance=0)
        assert [len(folders) for folders in prices.live_folders()] == [1, 1]

    def test_catalog_returns_one_row_per_key_before_and_after_compaction(
        self, spark, folder
    ):
        prices = PriceTable(spark, f"{folder}/prices")
        catalog = PriceCatalog(prices, "catalog_test", "stock")
        for n, batch in enumerate([self.TICKS[2:], self.TICKS[:2]]):
            catalog.create(folder)
            prices.upsert_ticks(table(spark, batch, schemas.TICKS), f"piece{n}")
        catalog.refresh()
        assert_rows_equal(catalog.read(), self.PRICES)
        prices.compact()
        catalog.refresh()
        assert_rows_equal(catalog.read(), self.PRICES)
        assert spark.table("catalog_test.stock_writes").count() == 3
        assert all(Path(path).is_dir() for path in prices.superseded_folders())

    def test_retention_handles_crashes_reruns_and_late_trades(self, spark, folder):
        def open_history():
            return TieredHistory(
                PriceTable(spark, f"{folder}/prices"), f"{folder}/bars"
            )

        trades = [
            ("AB", timestamp_at(0), 3.0),
            ("AB", timestamp_at(1), -1.0),
            ("AB", timestamp_at(2), 2.0),
            ("AB", timestamp_at(SECONDS_PER_DAY), None),
            ("AB", timestamp_at(2 * SECONDS_PER_DAY), 0.0),
        ]
        open_history().prices.import_prices(
            table(spark, trades, schemas.STORED_PRICES), "load"
        )
        crash_patch = patch.object(
            PriceTable,
            "drop_partitions",
            side_effect=OSError("crash made up by the test"),
        )
        with crash_patch, pytest.raises(OSError, match="made up"):
            open_history().retire(date(2024, 3, 6))
        open_history().retire(date(2024, 3, 7))
        open_history().prices.import_prices(
            table(spark, [("AB", timestamp_at(-1), 2.5)], schemas.STORED_PRICES), "late"
        )
        for _ in range(2):
            open_history().retire(date(2024, 3, 7))
        bars = [
            ("AB", timestamp_at(-1_800), "hour", 4, 2.5, 3.0, 2.0, 2.0),
            ("AB", timestamp_at(SECONDS_PER_DAY - 1_800), "hour", 1, *[None] * 4),
        ]
        assert_rows_equal(
            open_history().read(),
            [*bars, ("AB", timestamp_at(2 * SECONDS_PER_DAY), "trade", 1, *[0.0] * 4)],
        )

    def test_catalog_rejects_conflicting_table_name(self, spark, folder):
        for _ in range(2):
            PriceCatalog(
                PriceTable(spark, f"{folder}/first one"), "taken_test", "stock"
            ).create(folder)
        for name in ("stock", "stock_writes"):
            with pytest.raises(ValueError, match="exists"):
                PriceCatalog(
                    PriceTable(spark, f"{folder}/second"), "taken_test", name
                ).create(folder)


class TestTopics:
    @pytest.mark.parametrize("group_limit", [10, 1_000])
    def test_offsets_are_contiguous_and_ordered_by_ingest_time(
        self, spark, folder, monkeypatch, group_limit
    ):
        monkeypatch.setattr("quoteloom.sources.topics.GROUP_LIMIT", group_limit)
        monkeypatch.setattr("quoteloom.sources.topics.NOTE_OFFSETS_AFTER", 2)
        for batch_id, topic_names in enumerate(["ab", "", "", "a", "ab"]):
            rows = [
                (topic, timestamp_at(batch_id * 1_000 + 7 * n), b"x", None, n)
                for topic in topic_names
                for n in range(40)
            ]
            for _ in range(2):
                TopicFolder(spark, folder, partitions=3).publish(
                    table(spark, rows, UNSENT_MESSAGES_SCHEMA), f"batch{batch_id}"
                )
        by_partition = (
            TopicFolder(spark, folder).read().groupBy("topic", "partition_id")
        )
        offsets_df = by_partition.agg(
            sort_array(collect_list(struct("ingest_time", "msg_offset")))["msg_offset"]
        )
        partition_offsets = [row[2] for row in to_sorted_rows(offsets_df)]
        assert len(partition_offsets) == 6 and sum(map(len, partition_offsets)) == 200
        assert all(
            offsets == list(range(len(offsets))) for offsets in partition_offsets
        )

    def test_latest_per_key_returns_last_published_message(self, spark, folder):
        topics = TopicFolder(spark, folder)
        topics.publish(
            table(
                spark,
                [
                    ("t", timestamp_at(9), b"old", b"k", 0),
                    ("t", timestamp_at(9), b"only", b"l", 0),
                ],
                UNSENT_MESSAGES_SCHEMA,
            ),
            "one",
        )
        topics.publish(
            table(
                spark, [("t", timestamp_at(0), b"new", b"k", 0)], UNSENT_MESSAGES_SCHEMA
            ),
            "two",
        )
        assert_rows_equal(
            get_latest_per_key(topics.read("t")),
            [("t", b"k", b"new"), ("t", b"l", b"only")],
        )
        assert open_topics(spark, folder, since=timestamp_at(9)).read().count() == 2

    def test_kafka_round_trip_preserves_ingest_time(self, spark):
        records_df = to_kafka_records(
            table(
                spark,
                [("t", timestamp_at(0.25), b"\xff", None, 7)],
                UNSENT_MESSAGES_SCHEMA,
            )
        )
        stored_df = records_df.withColumns(
            {"offset": lit(3), "partition": lit(1), "timestamp": lit(timestamp_at(99))}
        )
        assert_rows_equal(
            from_kafka_records(stored_df),
            [(3, 1, "t", timestamp_at(0.25), None, b"\xff", 7)],
        )
        no_headers_df = stored_df.withColumn("headers", F.slice("headers", 1, 0))
        assert_rows_equal(
            from_kafka_records(no_headers_df),
            [(3, 1, "t", timestamp_at(99), None, b"\xff", None)],
        )

    def test_kafka_url_selects_kafka_connector(self, spark):
        options = open_topics(
            spark, "kafka://one:9092,two:9092", since=timestamp_at(0)
        ).reader_options("quotes")
        assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
        assert (options["subscribe"], options["startingTimestamp"]) == (
            "quotes",
            "1709649000000",
        )


class TestChannels:
    ROWS = (
        (1, 0, 1, "desk", timestamp_at(0), b"\xff", b"k"),
        (1, 0, 0, "desk", timestamp_at(1), None, None),
        (2, 0, 0, "DESK", timestamp_at(0), b"x", None),
    )

    def test_channel_names_are_case_sensitive(self, spark, folder):
        channels = ChannelLog(spark, folder)
        channels.publish(table(spark, self.ROWS, RELAYED_SCHEMA), "one")
        assert_rows_equal(channels.read("desk"), self.ROWS[:2])

    def test_sequence_numbers_are_unique_across_relays_and_increase_across_commits(
        self, spark, folder
    ):
        for offset, relay_ids in enumerate([range(40), [], range(40)]):
            rows = [
                (
                    relay_id,
                    0,
                    offset,
                    f"desk{relay_id % 5}",
                    timestamp_at(0),
                    b"x",
                    None,
                )
                for relay_id in relay_ids
            ]
            with settings_of(
                spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
            ):
                ChannelLog(spark, folder).publish(
                    table(spark, rows, RELAYED_SCHEMA), f"batch{offset}"
                )
        seq_numbers, offsets = zip(
            *to_sorted_rows(
                ChannelLog(spark, folder).log.read().select("seq", "msg_offset")
            ),
            strict=True,
        )
        assert len(set(seq_numbers)) == 80 and list(offsets) == sorted(offsets)

    def test_external_channels_preserve_message_order_per_relay(self, spark, folder):
        class FileClient:
            def __enter__(self):
                self.queued = []
                return self

            def __exit__(self, *exc_info):
                return False

            def publish(self, channel, message):
                self.queued.append((channel, message))

            def execute(self):
                for channel, message in self.queued:
                    with open(f"{folder}/{channel.encode().hex()}", "ab") as file:
                        file.write(message + b";")
                self.queued.clear()

        ExternalChannels(FileClient).publish(
            table(spark, self.ROWS, RELAYED_SCHEMA), "one"
        )
        assert {
            bytes.fromhex(file.name): file.read_bytes()
            for file in Path(folder).iterdir()
        } == {
            b"desk": b";\xff;",
            b"DESK": b"x;",
        }
        assert isinstance(open_channels(spark, "redis://cache:6379"), ExternalChannels)


def test_interrupted_replay_resumes_from_next_day(spark, folder):
    archive_df = table(
        spark,
        [("a", timestamp_at(day * SECONDS_PER_DAY), day) for day in (2, 0, 1)],
        READINGS_SCHEMA,
    )
    assert next(DailyReplay(archive_df, "time", folder).release()) == "2024-03-05"
    assert list(DailyReplay(archive_df, "time", folder).release()) == [
        "2024-03-06",
        "2024-03-07",
    ]


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        with scratch_scope():
            scoped_df = materialize(spark.range(3), outlive_scope=True)
        paths = [Path(path.removeprefix("file:")) for path in scoped_df.inputFiles()]
        assert all(
            file.exists()
            and file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
            for file in paths
        )
    assert not any(file.exists() for file in paths)
    assert unscoped_df.count() == 3


def test_save_table_fails_if_path_exists(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_table(spark.range(1), folder)
