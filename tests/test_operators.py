"""Test the generic operators against brute-force results, using block sizes small enough to split every key."""

import random
import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    floor,
    lag,
    last,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from quoteloom.functions.columns import floor_div
from quoteloom.operators.anchors import (
    detect_threshold_moves,
    compute_block_transitions,
    scan_price_moves,
)
from quoteloom.operators.components import connected_components
from quoteloom.operators.frames import with_exponential_averages, with_moving_moments
from quoteloom.operators.groups import find_hot_keys, top_n
from quoteloom.operators.intervals import (
    interval_heads,
    interval_join,
    interval_statistics,
    interval_tails,
    paginate_events,
)
from quoteloom.operators.joins import asof_join, lookup_join
from quoteloom.operators.quantiles import exact_percentiles
from quoteloom.operators.scan import (
    last_non_null,
    max_before,
    position,
    previous,
    running_sum,
    scan,
    scan_in_time,
)
from tests.support import assert_rows_equal, timestamp_at, settings_of, table

SKEWED_KEYS = ["hot", "hot", "hot", "a", "b"]


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.mark.parametrize("block_size", [1, 17, 10_000])
def test_scan_matches_window_partitioned_by_key(spark, chance, block_size):
    source = [
        (
            chance.choice([*SKEWED_KEYS, None]),
            n - 200,
            chance.choice([None, chance.randrange(50)]),
        )
        for n in range(400)
    ]
    source = table(spark, source, "key STRING, n BIGINT, value BIGINT")
    running_window = Window.partitionBy("key").orderBy("n")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    columns = {
        "position": (position(), row_number().over(running_window)),
        "total": (running_sum("value"), F.sum("value").over(running_window)),
        "high": (max_before("value"), F.max("value").over(preceding_window)),
        "previous": (previous("value"), last("value", True).over(preceding_window)),
        "known": (last_non_null("value"), last("value", True).over(running_window)),
    }
    aggregates = {name: pair[0] for name, pair in columns.items()}
    scanned = scan(source, ["key"], ["n"], floor_div("n", block_size), **aggregates)
    assert_rows_equal(
        scanned, source.withColumns({name: pair[1] for name, pair in columns.items()})
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_scan_splits_skewed_timestamp_into_ranges(spark, monkeypatch, backwards):
    monkeypatch.setattr("quoteloom.operators.scan.CROWDED_ROWS", 500)
    df = spark.range(12_000).selectExpr(
        "timestamp_seconds(if(id % 4 = 0, id, 6000)) AS time",
        "xxhash64(id) AS seq",
        "nullif(id % 7 = 0, true) AS key",
    )
    order = [desc(name) if backwards else asc(name) for name in ("time", "seq")]
    key_window = Window.partitionBy("key").orderBy(order)
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scanned = scan_in_time(
            df,
            ["key"],
            ["time", "seq"],
            backwards,
            n=position(),
            before=previous("seq"),
        )
        assert_rows_equal(
            scanned,
            df.select("*", row_number().over(key_window), lag("seq").over(key_window)),
        )
        partition_counts = (
            scanned.groupBy(spark_partition_id())
            .agg(F.count("n").alias("rows"))
            .collect()
        )
    assert max(partition.rows for partition in partition_counts) < 12_000 / 2


@pytest.mark.parametrize("crowded_rows", [20, 10_000])
def test_distinct_scan_removes_duplicates(spark, chance, monkeypatch, crowded_rows):
    monkeypatch.setattr("quoteloom.operators.scan.CROWDED_ROWS", crowded_rows)
    keys = [*SKEWED_KEYS, None]
    values = [None, *range(5)]
    source = [
        (
            chance.choice(keys),
            timestamp_at(30 * chance.randrange(8)),
            seq,
            chance.choice(values),
        )
        for seq in range(300)
    ]
    source = table(
        spark,
        source + source[::2] + source[::3],
        "key STRING, time TIMESTAMP, seq BIGINT, value BIGINT",
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time", "seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scanned = scan_in_time(
            source, ["key"], ["time", "seq"], distinct=True, high=max_before("value")
        )
        assert_rows_equal(
            scanned,
            source.distinct().withColumn("high", F.max("value").over(preceding_window)),
        )
    with pytest.raises(ValueError, match="running sum"):
        scan_in_time(source, ["key"], ["time", "seq"], distinct=True, n=position())


def test_scan_distributes_hot_key_across_partitions(spark):
    df = spark.range(20_000).withColumn("key", lit("hot"))
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = scan(df, ["key"], ["id"], floor_div("id", 100), n=position())
        partition_counts = (
            numbered.groupBy(spark_partition_id())
            .agg(F.count("n").alias("rows"))
            .collect()
        )
    assert max(partition.rows for partition in partition_counts) < 20_000 / 4


def test_lookup_join_uses_aqe_skew_join_when_broadcast_is_disabled(spark):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1_000)
    df = spark.range(0, 200_000, 1, 16).select(
        skewed_key.alias("key"), xxhash64("id").alias("value")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings_of(spark, skew_join_conf):
        joined = lookup_join(df, df.groupBy("key").count(), ["key"], "left")
        assert joined.toArrow().num_rows == 200_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_top_n_and_find_hot_keys(spark, chance):
    rows = [(chance.choice(SKEWED_KEYS), n) for n in range(2_000)] + [("rare", 1)]
    df = table(spark, rows, "key STRING, n INT")
    by_key = {
        key: sorted((n for k, n in rows if k == key), reverse=True)
        for key in [*SKEWED_KEYS, "rare"]
    }
    expected = [
        (key, n, rank)
        for key, numbers in by_key.items()
        for rank, n in enumerate(numbers[:3], 1)
    ]
    assert_rows_equal(top_n(df, ["key"], [desc("n")], 3, "rank", salt="n"), expected)
    assert_rows_equal(find_hot_keys(df, ["key"], 1_000), [("hot",)])
    assert find_hot_keys(df, ["key"], len(by_key["hot"])) is None


class TestTimeMatching:
    @pytest.fixture(autouse=True)
    def inputs(self, spark, chance):
        def sample_timestamp():
            return timestamp_at(
                chance.choice([0, 0, 0, 3 * 86_400]) + 30 * chance.randrange(25)
            )

        seqs = chance.sample(range(-5_000, 5_000), 2_000)
        self.events = sorted(
            (sample_timestamp(), seq, chance.choice(SKEWED_KEYS), chance.random())
            for seq in seqs
        )
        self.intervals = [
            (
                n,
                chance.choice([*SKEWED_KEYS, "silent", None]),
                sample_timestamp(),
                chance.choice([None, sample_timestamp(), sample_timestamp()]),
            )
            for n in range(90)
        ]
        self.event_table = table(
            spark,
            self.events,
            "ingest_time TIMESTAMP, seq BIGINT, key STRING, y DOUBLE",
        )
        self.interval_table = table(
            spark, self.intervals, "n INT, key STRING, start TIMESTAMP, end TIMESTAMP"
        )

    def contents(self):
        for n, key, start, end in self.intervals:
            yield n, [
                e
                for e in self.events
                if e[2] == key and start <= e[0] and (end is None or e[0] < end)
            ]

    def test_interval_join(self):
        joined = interval_join(self.event_table, self.interval_table, ["key"])
        assert_rows_equal(
            joined.select("n", "seq"),
            [(n, event[1]) for n, events in self.contents() for event in events],
        )

    @pytest.mark.parametrize("length", [1, 30])
    def test_interval_tails(self, length):
        tails = interval_tails(
            self.event_table, self.interval_table, ["key"], length, "tail"
        )
        expected = [
            (n, [event[1] for event in events[-length:]])
            for n, events in self.contents()
        ]
        assert_rows_equal(tails.select("n", "tail.seq"), expected)

    def test_interval_heads_and_tails_reuse_paginated_events(self):
        paged_events = paginate_events(
            self.event_table, self.interval_table, ["key"], 30
        )
        heads = interval_heads(
            paged_events.only("seq"), self.interval_table, ["key"], 30, "head"
        )
        assert_rows_equal(
            heads.select("n", "head.seq"),
            [(n, [e[1] for e in events[:30]]) for n, events in self.contents()],
        )
        tails = interval_tails(
            paged_events, self.interval_table.filter("n % 2 = 0"), ["key"], 30, "tail"
        )
        expected = [
            (n, [e[3] for e in events[-30:]])
            for n, events in self.contents()
            if n % 2 == 0
        ]
        assert_rows_equal(tails.select("n", "tail.y"), expected)
        with pytest.raises(ValueError, match="pages of 30"):
            interval_tails(paged_events, self.interval_table, ["key"], 31, "tail")

    def test_interval_statistics(self):
        expected = []
        for n, events in self.contents():
            values = [event[3] for event in events]
            expected.append(
                (
                    n,
                    len(values),
                    *(
                        (values[0], values[-1], min(values), max(values))
                        if values
                        else [None] * 4
                    ),
                )
            )
        stats_df = interval_statistics(
            self.event_table, self.interval_table, ["key"], "y"
        )
        assert_rows_equal(
            stats_df.select("n", "count", "first", "last", "min", "max"), expected
        )

    @pytest.mark.parametrize("forward", [False, True])
    def test_asof_join(self, forward):
        events = [event for event in self.events if event[1] % 20 == 0]
        expected = []
        for n, key, time, _ in self.intervals:
            matching_seqs = [
                e[1]
                for e in events
                if e[2] == key and (e[0] >= time if forward else e[0] <= time)
            ]
            expected.append(
                (n, matching_seqs[0 if forward else -1] if matching_seqs else None)
            )
        sampled_events_df = self.event_table.filter("seq % 20 = 0")
        matched = asof_join(
            self.interval_table,
            sampled_events_df,
            ["key"],
            "start",
            forward,
            found="seq",
        )
        assert_rows_equal(matched.select("n", "found"), expected)


class TestFrames:
    @pytest.fixture(autouse=True)
    def inputs(self, spark, chance):
        noisy = [100 + chance.random() for _ in range(400)]
        self.series = {
            "noisy": noisy,
            "short": [3.0],
            "spiked": [1e9, *[0.1] * 60],
            "below": [-v for v in noisy[:9]],
        }
        rows = [
            (key, n, value)
            for key, values in self.series.items()
            for n, value in enumerate(values, 1)
        ]
        self.table = table(spark, rows, "key STRING, n BIGINT, value DOUBLE")

    @pytest.mark.parametrize("length", [1, 7, 50])
    def test_moving_moments(self, length):
        expected = []
        for key, values in self.series.items():
            for n in range(1, len(values) + 1):
                frame = values[max(0, n - length) : n]
                expected.append(
                    (
                        key,
                        n,
                        len(frame),
                        statistics.fmean(frame),
                        statistics.pvariance(frame),
                    )
                )
        moments = with_moving_moments(
            self.table, ["key"], "n", "value", chunk_rows=16, frame=length, other=3
        )
        assert_rows_equal(moments.select("key", "n", "frame.*"), expected)

    @pytest.mark.parametrize("chunk_rows", [5, 4_096])
    def test_exponential_averages(self, chunk_rows):
        expected = []
        for key, values in self.series.items():
            fast_ema = slow_ema = values[0]
            for n, value in enumerate(values, 1):
                fast_ema = 0.9 * value + 0.1 * fast_ema
                slow_ema = 0.01 * value + 0.99 * slow_ema
                expected.append((key, n, fast_ema, slow_ema))
        averages = with_exponential_averages(
            self.table, ["key"], "n", "value", chunk_rows, quick=0.9, slow=0.01
        )
        assert_rows_equal(averages.select("key", "n", "quick", "slow"), expected)


def test_exact_percentiles(spark, chance):
    groups = {
        size: sorted(chance.randrange(-40, 40) / 8 for _ in range(size))
        for size in (1, 2, 19, 20, 21, 500)
    }
    df = table(
        spark,
        [(size, v) for size, values in groups.items() for v in values],
        "size INT, v DOUBLE",
    )
    expected = [
        (n, values[(n + 1) // 2 - 1], values[(95 * n + 99) // 100 - 1])
        for n, values in groups.items()
    ]
    assert_rows_equal(
        exact_percentiles(df, ["size"], "v", floor("v"), p50=50, p95=95), expected
    )


def test_connected_components(spark, chance):
    chain = chance.sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((9, leaf) for leaf in range(1, 9)),
        (1, 2),
        (2, 1),
        (50, 50),
    ]
    components = connected_components(table(spark, edges, "a INT, b INT"), "a", "b")
    assert_rows_equal(
        components,
        [(node, 100) for node in chain] + [(node, 1) for node in range(1, 10)],
    )


PRICES = st.sampled_from([97.0, 98.01, 99.0, 99.5, 100.0, 100.5, 101.0, 102.01, 104.0])


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(PRICES, max_size=30), PRICES)
def test_block_transitions_yield_same_anchor_as_sequential_scan(prices, anchor):
    moves = scan_price_moves(prices, anchor, 1.01, 0.99)
    running_extrema, exit_anchors = compute_block_transitions(prices, 1.01, 0.99)
    triggered_exits = [
        exit_anchor
        for price, exit_anchor in zip(running_extrema, exit_anchors, strict=True)
        if not anchor * 0.99 < price < anchor * 1.01
    ]
    assert triggered_exits[:1] == [prices[move["index"]] for move in moves[-1:]]


@pytest.mark.parametrize("block_rows", [1, 25])
def test_detect_threshold_moves(spark, chance, block_rows):
    rows, expected = [], []
    for symbol, stored_anchor, count in (
        ("new", None, 300),
        ("known", 90.0, 50),
        ("single", None, 1),
    ):
        price, anchor = 100.0, stored_anchor or 100.0
        for n in range(count):
            rows.append((symbol, timestamp_at(n // 3 * 10), n, price, stored_anchor))
            if price >= anchor * 1.01 or price <= anchor * 0.99:
                expected.append((*rows[-1][:4], anchor))
                anchor = price
            price += chance.choice([-0.5, -0.25, 0, 0.25, 0.5])
    ticks = table(
        spark,
        rows,
        "symbol STRING, ingest_time TIMESTAMP, seq BIGINT, price DOUBLE, anchor DOUBLE",
    )
    assert_rows_equal(detect_threshold_moves(ticks, 1.01, 0.99, block_rows), expected)
