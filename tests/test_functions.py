"""Tests for wire formats and time arithmetic. All malformed messages are synthetic."""

import json
import math
import random
import re
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from quoteloom.functions.columns import floor_div, last_items
from quoteloom.functions.quotes import accepted_quotes, decode_quotes, encode_quote
from quoteloom.functions.summaries import encode_summary, extract_points
from quoteloom.functions.times import format_wire_time, time_label, utc_date, window_end
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    quote,
    to_sorted_rows,
    summary,
    table,
    iso_timestamp_at,
)

VALID_PAYLOAD = quote("AB", "143.50")


def timed(text: str) -> bytes:
    return VALID_PAYLOAD.replace(iso_timestamp_at(0).encode(), text.encode())


PAYLOADS = {
    "bad_encoding": [
        b"\xff\x41",
        VALID_PAYLOAD.replace(b"AB", b"\xed\xa0\x80"),
        VALID_PAYLOAD + b"\xc3",
    ],
    "bad_json": [
        *(
            None,
            b"",
            b" ",
            b"null",
            b"12",
            b"<html>",
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD[:30],
            VALID_PAYLOAD[1:-1],
            b" " + VALID_PAYLOAD[1:-1],
        ),
        *(
            VALID_PAYLOAD.replace(b'"', b"'"),
            VALID_PAYLOAD[:-1] + b",]",
            quote("AB", math.nan),
            VALID_PAYLOAD.replace(b"AB", b"A\tB"),
        ),
        *(
            VALID_PAYLOAD.replace(b"AB", b"\\x"),
            b"\xef\xbb\xbf" + VALID_PAYLOAD,
            VALID_PAYLOAD.replace(b'"143.50"', b"0143"),
        ),
    ],
    "no_quote": [b"[]", b" [ ] "],
    "bad_symbol": [
        b"[null]",
        b"[{}]",
        quote(None, "1"),
        quote("", "x"),
        VALID_PAYLOAD.replace(b"StockSymbol", b"stocksymbol"),
    ],
    "bad_price": [
        *(
            quote("AB", price)
            for price in (
                None,
                "",
                "1,234.50",
                "12d",
                "0x1p3",
                "NaN",
                "inf",
                "1e999",
                ".",
                "1e",
            )
        ),
        *(quote("AB", price) for price in ("１２", "1\n", "1 2", True, [1], {"a": 1})),
        VALID_PAYLOAD.replace(b'"143.50"', b"1e999"),
    ],
    "bad_time": [
        *map(
            timed,
            [
                "2017-04-28 16:00:01",
                "2017-04-28T16:00:01.5Z",
                "2017-02-30T00:00:00Z",
                "17-04-28T16:00:01Z",
            ],
        ),
        *map(
            timed,
            [
                "2017-04-28T16:00:01+00:00",
                "2017-04-28T24:00:00Z",
                "2016-12-31T23:59:60Z",
                "",
            ],
        ),
        *map(
            timed,
            [
                "0000-01-01T00:00:00Z",
                "2017-04-28T16:00:01Z\\n",
                " 2017-04-28T16:00:01Z",
            ],
        ),
    ],
}


def decode(spark, payloads):
    return decode_quotes(table(spark, enumerate(payloads), "n INT, payload BINARY"))


@pytest.mark.parametrize("reason", PAYLOADS)
def test_malformed_message_gets_first_matching_rejection_reason(spark, reason):
    payloads = PAYLOADS[reason]
    assert_rows_equal(
        decode(spark, payloads).select("payload", "reason"),
        [(payload, reason) for payload in payloads],
    )


def test_accepts_non_canonical_quote_formats(spark):
    prices = {
        143.5: 143.5,
        " 12.5 ": 12.5,
        "1e2": 100.0,
        "0": 0.0,
        "-3": -3.0,
        "+.5": 0.5,
        "5.": 5.0,
        10**30: 1e30,
    }
    cases = [
        *(
            (quote("AB", raw_price), "AB", price, timestamp_at(0))
            for raw_price, price in prices.items()
        ),
        *(
            (quote(symbol, "1"), symbol, 1.0, timestamp_at(0))
            for symbol in (" ", "ab ", "ＡＢ", 'A"\\', "\U0001f4c8")
        ),
        (
            timed("2017-4-8T6:0:1Z"),
            "AB",
            143.5,
            datetime(2017, 4, 8, 6, 0, 1, tzinfo=UTC),
        ),
        (b"\n " + VALID_PAYLOAD.replace(b",", b",\r\n"), "AB", 143.5, timestamp_at(0)),
        (
            VALID_PAYLOAD[:-1] + b", null, 3, " + quote("CD", "x")[1:],
            "AB",
            143.5,
            timestamp_at(0),
        ),
        (VALID_PAYLOAD[:-2] + b', "LastTradePrice": "9"}]', "AB", 9.0, timestamp_at(0)),
        (
            VALID_PAYLOAD[:-2] + b', "After": {"LastTradePrice": "9"}}]',
            "AB",
            143.5,
            timestamp_at(0),
        ),
    ]
    quotes = accepted_quotes(decode(spark, [case[0] for case in cases]))
    assert_rows_equal(
        quotes, [(n, *case[1:]) for n, case in enumerate(cases)], tolerance=0
    )


def generate_corrupted_copies(text: str, count: int) -> list[str]:
    """Return copies of the text with a few characters randomly deleted, replaced or inserted."""
    rng, copies = random.Random(0), []
    for _ in range(count):
        corrupted = text
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(corrupted))
            noise = rng.choice(["", "", "NaN", *"\"'\\{}[],: \t0.e-x"])
            corrupted = (
                corrupted[:index]
                + noise
                + corrupted[index + rng.choice([0, 1, 1, 3]) :]
            )
        copies.append(corrupted)
    return copies


def parse_json_prefix(text: str) -> object:
    """Parse the leading JSON value with Python's strict parser, returning None if it is invalid."""
    try:
        return json.JSONDecoder(parse_constant=int).raw_decode(text.lstrip())[0]
    except ValueError:
        return None


def is_valid_timestamp(text: object) -> bool:
    try:
        return " " not in text and bool(datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ"))
    except (TypeError, ValueError):
        return False


def test_corrupted_quote_validation_matches_python_parser(spark):
    def get_expected_reason(text):
        quotes = parse_json_prefix(text)
        if not isinstance(quotes, list):
            return "bad_json"
        if not quotes:
            return "no_quote"
        if not isinstance(quotes[0], dict) or not quotes[0].get("StockSymbol"):
            return "bad_symbol"
        price = str(quotes[0].get("LastTradePrice"))
        if not re.fullmatch(
            r" *-?(\d+\.?\d*|\.\d+)(e[-+]?\d+)? *", price
        ) or math.isinf(float(price)):
            return "bad_price"
        return (
            None
            if is_valid_timestamp(quotes[0].get("LastTradeDateTime"))
            else "bad_time"
        )

    texts = generate_corrupted_copies(
        VALID_PAYLOAD.decode()[:-2]
        + ', "Flags": [1.5, {"a": "b"}, null]}, {"StockSymbol": "CD"}]',
        20_000,
    )
    decoded = decode(spark, [text.encode() for text in texts])
    assert_rows_equal(
        decoded.select("payload", "reason"),
        [(text.encode(), get_expected_reason(text)) for text in texts],
    )


def test_corrupted_summary_validation_matches_python_parser(spark):
    def is_valid_summary(text):
        fields = parse_json_prefix(text)
        if not isinstance(fields, dict) or type(fields.get("average")) not in (
            int,
            float,
        ):
            return False
        return (
            fields.get("symbol")
            and math.isfinite(fields["average"])
            and is_valid_timestamp(fields.get("last_sample_time"))
        )

    texts = generate_corrupted_copies(
        summary("AB", 12.25, 0)[:-1] + ', "notes": ["x", {"y": 2}], "z": "w"}', 20_000
    )
    messages = table(spark, enumerate(texts), "seq INT, message STRING")
    points = extract_points(
        messages.withColumns({"channel": col("message"), "ingest_time": lit(0)})
    )
    assert_rows_equal(
        points.select("channel"), [(text,) for text in texts if is_valid_summary(text)]
    )


def test_filtered_payload_is_parsed_once(spark):
    messages = spark.range(9).select(
        col("id").cast("string").cast("binary").alias("payload")
    )
    quotes = accepted_quotes(decode_quotes(messages)).filter(
        "price > 1 AND symbol = 'AB'"
    )
    assert (
        quotes._jdf.queryExecution().executedPlan().toString().count("parseJson") == 1
    )


def test_quote_encoding_round_trips(spark):
    prices = [0.1 + 0.2, 1e7, 5e-324, 1.7976931348623157e308, -0.001, 2e23, 0.0]
    ticks = [
        (f'"\\\n é\U0001f4c8 {n}', price, timestamp_at(n))
        for n, price in enumerate(prices)
    ]
    df = table(spark, ticks, "symbol STRING, price DOUBLE, trade_time TIMESTAMP")
    assert_rows_equal(
        accepted_quotes(
            decode_quotes(df.select(encode_quote(*df.columns).alias("payload")))
        ),
        ticks,
        tolerance=0,
    )


def test_encoded_summary_has_exactly_four_fields(spark):
    df = table(
        spark,
        [("AB", timestamp_at(-2), timestamp_at(5), 143.75)],
        "s STRING, traded TIMESTAMP, sampled TIMESTAMP, mean DOUBLE",
    )
    [(payload,)] = to_sorted_rows(df.select(encode_summary(*df.columns)))
    expected = {
        "symbol": "AB",
        "last_trade_time": iso_timestamp_at(-2),
        "last_sample_time": iso_timestamp_at(5),
        "average": 143.75,
    }
    assert list(json.loads(payload).items()) == list(expected.items())


def test_time_functions_use_utc_regardless_of_session_timezone(spark):
    in_dst_gap = datetime(2024, 3, 10, 2, 30, 4, 999_999, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    df = table(
        spark, [(in_dst_gap,), (before_epoch,), (timestamp_at(0),)], "t TIMESTAMP"
    )
    assert_rows_equal(
        df.select(
            format_wire_time("t"),
            time_label("t"),
            utc_date("t"),
            format_wire_time(window_end("t")),
        ),
        [
            (
                "2024-03-10T02:30:04Z",
                "02:30:04",
                date(2024, 3, 10),
                "2024-03-10T02:30:05Z",
            ),
            (
                "1969-12-31T23:59:59Z",
                "23:59:59",
                date(1969, 12, 31),
                "1970-01-01T00:00:00Z",
            ),
            (
                "2024-03-05T14:30:00Z",
                "14:30:00",
                date(2024, 3, 5),
                "2024-03-05T14:30:05Z",
            ),
        ],
    )


def test_floor_div_is_exact_beyond_double_precision(spark):
    numbers = [-7, -6, 0, 7, 2**62 + 1]
    df = table(spark, [(n,) for n in numbers], "n BIGINT")
    assert_rows_equal(df.select(floor_div("n", 3)), [(n // 3,) for n in numbers])


def test_last_items_returns_short_arrays_unchanged(spark):
    df = table(spark, [([],), ([1],), ([1, 2, 3],)], "a ARRAY<INT>")
    assert_rows_equal(df.select(last_items(col("a"), 2)), [([],), ([1],), ([2, 3],)])
