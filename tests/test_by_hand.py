"""Test boundary cases against manually calculated results."""

import json
import math
from datetime import date

from quoteloom import schemas
from quoteloom.analytics import bars, health, summaries, topics, trends, watches
from quoteloom.functions.mending import with_repaired_payloads
from quoteloom.functions.quotes import decode_quotes
from quoteloom.models.backtest import backtest
from tests.support import assert_rows_equal, timestamp_at, quote, table

SECONDS_PER_DAY = 86_400


def make_prices_df(spark, step=1, **prices_by_symbol):
    rows = [
        (symbol, timestamp_at(n * step), price)
        for symbol, prices in prices_by_symbol.items()
        for n, price in enumerate(prices)
    ]
    return table(spark, rows, schemas.STORED_PRICES)


def make_ticks_df(spark, *ticks):
    return table(
        spark,
        [
            (n, symbol, price, timestamp_at(0), timestamp_at(second))
            for n, (symbol, second, price) in enumerate(ticks)
        ],
        schemas.TICKS,
    )


def test_max_drawdown_breaks_ties_by_earliest_trough_and_peak(spark):
    prices_df = make_prices_df(
        spark,
        twice=[8, 6, 8, 4, 8, 16, 8],
        rising=[1, 1, 2],
        open=[None, 4, math.nan, 0, 1, 3],
        unusable=[-1],
    )
    assert_rows_equal(
        bars.max_drawdown(prices_df),
        [
            ("twice", 0.5, timestamp_at(0), 8.0, timestamp_at(3), 4.0, timestamp_at(4)),
            ("rising", 0.0, timestamp_at(0), 1.0, timestamp_at(0), 1.0, None),
            ("open", 0.75, timestamp_at(1), 4.0, timestamp_at(4), 1.0, None),
        ],
    )


def test_crossovers_ignore_tied_averages_and_initial_direction(spark):
    result_df = trends.moving_average_crossovers(
        make_prices_df(spark, 60, AB=[1, 2, 2, 3, 3, 1, 1, 5]), fast=1, slow=2
    )
    assert_rows_equal(
        result_df,
        [
            ("AB", timestamp_at(300), "down", 1.0, 2.0),
            ("AB", timestamp_at(420), "up", 5.0, 3.0),
        ],
    )


def test_symbol_audience_treats_watch_end_as_exclusive(spark):
    events = [
        (1, "AB", "add", 0),
        (1, "AB", "remove", 5),
        (2, "AB", "add", 5),
        (9, "AB", "add", 7),
        (1, "AB", "add", 8),
    ]
    events += [(2, "AB", "add", 6), (2, "CD", "add", 8)]
    watch_events_df = table(
        spark,
        [
            (n, *event, timestamp_at(second))
            for n, (*event, second) in enumerate(events)
        ],
        schemas.WATCH_EVENTS,
    )
    subscribers_df = table(
        spark,
        [
            (1, "desk", timestamp_at(0), None),
            (2, "desk", timestamp_at(0), timestamp_at(8)),
        ],
        schemas.SUBSCRIBERS,
    )
    assert_rows_equal(
        watches.symbol_audience(watch_events_df, subscribers_df),
        [("AB", 4, 3, 2, 2, timestamp_at(7)), ("CD", 1, 1, 0, 0, None)],
    )


def test_forward_fill_stops_when_value_is_stale(spark):
    result_df = summaries.gap_filled_averages(
        make_ticks_df(spark, ("AB", 0, 1), ("AB", 4.9, 2), ("AB", 10, 7), ("AB", 80, 9))
    )
    filled_rows = [
        ("AB", timestamp_at(15 + 5 * age), 7.0, 0, age) for age in range(1, 13)
    ]
    observed_rows = [
        ("AB", timestamp_at(5), 1.5, 2, 0),
        ("AB", timestamp_at(15), 7.0, 1, 0),
        ("AB", timestamp_at(85), 9.0, 1, 0),
    ]
    assert_rows_equal(
        result_df, [*observed_rows, ("AB", timestamp_at(10), 1.5, 0, 1), *filled_rows]
    )


def test_mixed_window_bias_uses_first_symbol_as_baseline(spark):
    result_df = summaries.mixed_window_bias(
        make_ticks_df(spark, ("AB", 4, 10), ("CD", 0, 100), ("AB", 1, 40), ("CD", 5, 3))
    )
    assert_rows_equal(
        result_df,
        [
            (timestamp_at(5), 2, "AB", 25.0, 50.0, 25.0),
            (timestamp_at(10), 1, "CD", 3.0, 3.0, 0.0),
        ],
    )


def test_offset_audit_distinguishes_null_from_empty_and_detects_duplicates_across_partitions(
    spark,
):
    rows = [
        (5, 0, None),
        (6, 0, b""),
        (9, 0, None),
        (11, 0, b"x"),
        (0, 1, b"x"),
        (1, 1, b"y"),
    ]
    messages_df = table(
        spark,
        [
            (offset, partition, "t", timestamp_at(0), None, payload)
            for offset, partition, payload in rows
        ],
        schemas.TOPIC_MESSAGES,
    )
    assert_rows_equal(
        topics.offset_audit({"raw": messages_df}),
        [("raw", "t", 0, 4, 5, 11, 3, 2, 1), ("raw", "t", 1, 2, 0, 1, 0, 0, 1)],
    )


def test_first_quotes_skips_many_leading_malformed_messages(spark):
    malformed_rows = [
        (offset, partition, "t", timestamp_at(0), None, b"[")
        for partition in (0, 1)
        for offset in range(7, 39)
    ]
    valid_rows = [
        (offset, partition, "t", timestamp_at(offset), None, quote("AB", offset))
        for partition, offset in [(0, 39), (0, 40), (2, 3), (3, 5_000)]
    ]
    messages_df = table(
        spark,
        [*malformed_rows, *valid_rows, (0, 3, "t", timestamp_at(0), None, None)],
        schemas.TOPIC_MESSAGES,
    )
    expected = [
        (
            "t",
            partition,
            offset,
            timestamp_at(offset),
            "AB",
            float(offset),
            timestamp_at(0),
        )
        for partition, offset in [(0, 39), (2, 3), (3, 5_000)]
    ]
    assert_rows_equal(topics.first_quotes(messages_df), expected)


def test_relay_coverage_treats_start_time_as_inclusive(spark):
    messages = [
        (n, 0, topic, timestamp_at(n), None, b"")
        for topic in ("relayed", "forgotten")
        for n in range(3)
    ]
    routes = [
        (1, "relayed", "desk", timestamp_at(1)),
        (2, "relayed", "desk", timestamp_at(2)),
        (3, "relayed", "DESK", timestamp_at(2)),
        (4, "absent", "x", timestamp_at(0)),
    ]
    result_df = topics.relay_coverage(
        table(spark, messages, schemas.TOPIC_MESSAGES),
        table(spark, routes, schemas.RELAY_ROUTES),
    )
    assert_rows_equal(
        result_df,
        [("relayed", 3, 1, timestamp_at(1), 3, 1), ("forgotten", 0, 0, None, 3, 3)],
    )


def test_payload_repair_fixes_only_formatting_errors(spark):
    def make_message(price="1", trade_time="2024-03-05T14:30:00Z", symbol="AB"):
        return {
            "StockSymbol": symbol,
            "LastTradePrice": price,
            "LastTradeDateTime": trade_time,
            "Note": None,
            "Extra": [{}],
        }

    repairable_cases = [
        (make_message(), 1.0, 0),
        (make_message("-1,234.50", "2024-03-05 15:30:07.999+01:00"), -1234.5, 7),
        ([make_message("12,345,678"), None, make_message("x")], 12345678.0, 0),
        ([make_message(2.5, "2024-03-05T14:30:01")], 2.5, 1),
        ([make_message(trade_time="2024-03-04T20:30:00-18:00")], 1.0, 0),
    ]
    bad_prices = ["1,23", "1234,567", " 1,234", "+1,234", "1,234.", "١,234"]
    bad_times = [
        "2024-3-05 14:30:00",
        "2024-02-30 14:30:00",
        "2024-03-05T14:30:00+18:01",
        "2024-03-05 14:30:00\n",
    ]
    bad_times += [
        "2024-03-05  14:30:00",
        "2024-03-05 24:00:00",
        "2024-03-05 14:30:60",
        "2024-03-05T14:30:00+01:60",
    ]
    invalid_cases = [([make_message(price)], "bad_price") for price in bad_prices]
    invalid_cases += [
        ([make_message(trade_time=trade_time)], "bad_time") for trade_time in bad_times
    ]
    invalid_cases += [
        ({}, "bad_symbol"),
        (make_message("1,000", symbol=""), "bad_symbol"),
        ([], "no_quote"),
        ("text", "bad_json"),
    ]
    unparseable_cases = [
        (b"{},{}", "bad_json"),
        (b"{'a': 1}", "bad_json"),
        (b"{\xff}", "bad_encoding"),
        (None, "bad_json"),
    ]

    cases = [
        (json.dumps(content).encode(), None, price, timestamp_at(second))
        for content, price, second in repairable_cases
    ]
    cases += [
        (json.dumps(content).encode(), reason, None, None)
        for content, reason in invalid_cases
    ]
    cases += [(*case, None, None) for case in unparseable_cases]
    repaired_df = decode_quotes(
        with_repaired_payloads(
            table(spark, [case[:1] for case in cases], "payload BINARY"), "mended"
        ),
        "mended",
    )
    quote_exprs = [
        f"if(reason IS NULL, {name}, NULL)" for name in ("price", "trade_time")
    ]
    assert_rows_equal(repaired_df.selectExpr("payload", "reason", *quote_exprs), cases)


def test_staleness_deduplicates_and_excludes_invalid_ticks(spark):
    ticks = [
        (1, "AB", 1.0, timestamp_at(50), timestamp_at(40)),
        (2, "AB", 1.0, timestamp_at(0), timestamp_at(61)),
        (3, "AB", 1.0, timestamp_at(60), timestamp_at(62)),
    ] * 2
    # Synthetic bad records. A reused seq is a duplicate only if the symbol and both timestamps also match.
    ticks += [
        (3, "AB", 2.0, timestamp_at(60), timestamp_at(62)),
        (3, "AB", 1.0, timestamp_at(60), timestamp_at(63)),
        (3, "ab", 1.0, timestamp_at(60), timestamp_at(62)),
    ]
    ticks += [
        (2, "AB", 1.0, timestamp_at(1), timestamp_at(61)),
        (4, None, 1.0, timestamp_at(0), timestamp_at(1)),
        (5, "", 1.0, timestamp_at(0), timestamp_at(1)),
    ]
    ticks += [
        (6, "AB", math.nan, timestamp_at(99), timestamp_at(1)),
        (7, "AB", 1.0, None, timestamp_at(1)),
        (8, "AB", 1.0, timestamp_at(99), None),
    ]
    day = date(2024, 3, 5)
    expected = [
        ("AB", day, 5, 3.0, 61.0, 61.0, 1, 1, 2),
        ("ab", day, 1, 2.0, 2.0, 2.0, 0, 0, 0),
    ]
    assert_rows_equal(
        health.quote_staleness(table(spark, ticks, schemas.TICKS)), expected
    )
    assert_rows_equal(health.quote_staleness(table(spark, [], schemas.TICKS)), [])


def test_backtest_uses_best_rule_from_previous_day(spark, folder):
    daily_prices = [[10, 11, 12], [9, 27, 28], [30]]
    rows = [
        ("AB", timestamp_at(day * SECONDS_PER_DAY + 60 * n), price)
        for day, prices in enumerate(daily_prices)
        for n, price in enumerate(prices)
    ]
    rows += [("flat", timestamp_at(day * SECONDS_PER_DAY), 5) for day in (0, 1)]
    result_df = backtest(
        table(spark, rows, schemas.STORED_PRICES),
        folder,
        fast_lengths=[1],
        slow_lengths=[2, 9],
        cost=0.01,
    )
    assert_rows_equal(
        result_df,
        [
            (
                "AB",
                date(2024, 3, 6),
                1,
                2,
                2,
                9 / 12 * 28 / 27 * 0.99**2,
                9 / 12 * 28 / 27,
            ),
            ("AB", date(2024, 3, 7), 1, 9, 0, 1.0, 30 / 28),
            ("flat", date(2024, 3, 6), 1, 2, 0, 1.0, 1.0),
        ],
    )
    assert spark.read.parquet(f"{folder}/rule_growth").count() == 10
