"""A small synthetic test dataset with many ties, duplicates and malformed messages.

Timestamps fall on a coarse grid around midnight, so many of them are equal or lie exactly on a window
boundary. Sequence numbers are not in time order, and the data is skewed: one symbol has about a third of the rows.
"""

import json
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from quoteloom import schemas
from tests.support import (
    make_arrow_table,
    timestamp_at,
    quote,
    summary,
    iso_timestamp_at,
)

SECONDS_TO_MIDNIGHT = 9.5 * 3600
SECONDS_PER_DAY = 86_400

SYMBOLS = ["QZVRTX"] * 4 + [
    "AB",
    "AB",
    "ab",
    " AB",
    "ＡＢ",
    "\U0001f4c8",
    'Q"\\',
    "None",
]
CHANNELS = ["desk", "desk", "DESK", "floor"]
BAD_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -3.5, 1e4, 0.25]

# Deliberately corrupted messages.
BAD_QUOTES = [
    None,
    b"",
    b"\xff\x41",
    b"[]",
    b"[null]",
    b"[{}]",
    b"null",
    quote("AB", "1")[:-2],
    quote("AB", "1")[1:-1],
    quote("AB", "1").replace(b'"', b"'"),
    quote("AB", math.nan),
    quote("", "1"),
    quote("AB", "1,234.5"),
    quote("AB", [1]),
    quote("AB", "1").replace(b"03-05", b"02-30"),
]
BAD_SUMMARIES = [
    None,
    "",
    "pïng",
    f"[{summary('AB', 1, 0)}]",
    summary("AB", 1, 0)[:-1],
    summary("AB", math.nan, 0),
    summary("", 1, 0),
    json.dumps(
        {"symbol": "AB", "last_sample_time": iso_timestamp_at(0), "average": "1.5"}
    ),
    json.dumps(
        {"symbol": "AB", "last_sample_time": iso_timestamp_at(0), "average": True}
    ),
    json.dumps({"symbol": "AB", "average": 1}),
]


class EdgeCaseRowGenerator:
    """Generate edge-case rows, with one method per input table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def ticks(self) -> list[tuple]:
        rows = []
        for seq in self._numbers(2_500):
            second = self._second(step=2.5)
            trade_time = (
                None
                if self._chance(0.02)
                else timestamp_at(
                    int(second) - self.random.choice([0, 0, 1, 5, 60, 61, -2])
                )
            )
            rows.append(
                (
                    seq,
                    self._symbol(),
                    self._price(second),
                    trade_time,
                    timestamp_at(second),
                )
            )
        sparse_rows = [
            (
                10**13 + n,
                "SLOW",
                7.0,
                timestamp_at(0),
                timestamp_at(SECONDS_TO_MIDNIGHT + second),
            )
            for n, second in enumerate([-30, 0, 30.001])
        ]
        return self._with_copies(rows + sparse_rows)

    def quote_responses(self) -> list[tuple]:
        rows = []
        for poll_id in self._numbers(300):
            second = self._second(step=0.5)
            response = (
                (self._payload(second) or b"").decode(errors="replace")
                if self._chance(0.9)
                else None
            )
            end_second = second + self.random.choice([0.25, 1, 1.000001, -0.5])
            topic = self.random.choice(
                ["stock-price", "stock-price", "stock", None, ""]
            )
            rows.append(
                (
                    poll_id,
                    poll_id % 3,
                    self.random.choice(["AB", "ab"]),
                    topic,
                    timestamp_at(second),
                    timestamp_at(end_second),
                    response,
                )
            )
        return self._with_copies(rows)

    def quote_topic(self) -> list[tuple]:
        return self._topic(
            ["stock-price"] * 4 + ["stock", "STOCK-PRICE"], 1_200, self._payload
        )

    def summary_topic(self) -> list[tuple]:
        return self._topic(["one", "one", "two", "ONE"], 150, self._payload)

    def stored_prices(self) -> list[tuple]:
        dense_seconds = [int(self._second(step=5)) for _ in range(500)]
        sparse_seconds = [
            self.random.randrange(-8, 2) * SECONDS_PER_DAY
            + self.random.randrange(90) * 30
            for _ in range(2_500)
        ]
        keys = sorted(
            {
                (self.random.choice(SYMBOLS), second)
                for second in dense_seconds + sparse_seconds
            }
        )
        linear_rows = [
            (symbol, timestamp_at(60 * n), 5.0 + slope * n)
            for symbol, slope in (("FLAT", 0), ("RISE", 1))
            for n in range(45)
        ]
        return (
            [
                (symbol, timestamp_at(second), self._price(second))
                for symbol, second in keys
            ]
            + linear_rows
            + [("ONCE", timestamp_at(0), 1.0)]
        )

    def relay_routes(self) -> list[tuple]:
        routes = [
            ("one", "desk", -SECONDS_PER_DAY),
            ("one", "desk", SECONDS_TO_MIDNIGHT),
            ("two", "DESK", SECONDS_TO_MIDNIGHT),
            ("none", "desk", 0),
        ]
        return [
            (relay_id, topic, channel, timestamp_at(second))
            for relay_id, (topic, channel, second) in enumerate(routes)
        ]

    def channel_messages(self) -> list[tuple]:
        rows = []
        for seq in self._numbers(2_000):
            second = self._second(step=5)
            sample_second = second - self.random.choice([0, 0, 5, 10, -5])
            valid_message = summary(
                self.random.choice(SYMBOLS[:6] + SYMBOLS[8:]),
                self.random.randrange(-4, 400) / 4,
                sample_second,
            )
            message = (
                self.random.choice(BAD_SUMMARIES)
                if self._chance(0.1)
                else valid_message
            )
            rows.append(
                (seq, self.random.choice(CHANNELS), message, timestamp_at(second))
            )
        return [*rows, (10**13, "noise", None, timestamp_at(0))]

    def subscribers(self) -> list[tuple]:
        channels = [*CHANNELS, *CHANNELS, None, "silent"]
        end_times = [
            None if self._chance(0.5) else timestamp_at(self._second(step=5))
            for _ in range(30)
        ]
        return [
            (
                n,
                self.random.choice(channels),
                timestamp_at(self._second(step=5) - SECONDS_PER_DAY),
                end_time,
            )
            for n, end_time in enumerate(end_times)
        ]

    def watch_events(self) -> list[tuple]:
        rows = []
        for seq in self._numbers(500):
            subscriber_id = 0 if self._chance(1 / 3) else self.random.randrange(34)
            action = self.random.choice(["add"] * 6 + ["remove"] * 3 + [None, "ADD"])
            rows.append(
                (
                    seq,
                    subscriber_id,
                    self._symbol(),
                    action,
                    timestamp_at(self._second(step=30)),
                )
            )
        return self._with_copies(rows)

    def _topic(self, topics: list[str], count: int, make_payload) -> list[tuple]:
        rows, offsets = [], {}
        for second in sorted(self._second(step=2.5) for _ in range(count)):
            topic = self.random.choice(topics)
            payload = make_payload(second)
            ingest_time = timestamp_at(
                second - self.random.choice([0] * 6 + [1, 10, 12.5, 600])
            )
            if self._chance(0.03):
                ingest_time = ingest_time.fromtimestamp(
                    int(ingest_time.timestamp()) / 1000, ingest_time.tzinfo
                )
            for _ in range(2 if self._chance(0.1) else 1):
                partition = self.random.randrange(3)
                offset = offsets.get(
                    (topic, partition), 16_300 * partition
                ) + self.random.choice([1] * 9 + [2, 70])
                offsets[topic, partition] = offset
                rows.append((offset, partition, topic, ingest_time, None, payload))
        return rows

    def _payload(self, second: float) -> bytes | None:
        if self._chance(0.15):
            return self.random.choice(BAD_QUOTES)
        price = self._level(second)
        raw_price = self.random.choice(
            [str(price), str(price), price, f" {price} ", f"+{price:e}", "0", "-3"]
        )
        return quote(self.random.choice(SYMBOLS), raw_price, second // 5 * 5)

    def _second(self, step: float) -> float:
        return (
            SECONDS_TO_MIDNIGHT
            + self.random.choice([-SECONDS_PER_DAY, 0])
            + step * self.random.randint(int(-200 / step), int(200 / step))
        )

    def _level(self, second: float) -> float:
        return (
            100
            + 8 * (second // (2 * SECONDS_PER_DAY) % 2)
            + self.random.choice([0, 0, 0, 0.1, 0.25, 1, -1, 1.7])
        )

    def _price(self, second: float) -> float | None:
        return (
            self.random.choice(BAD_PRICES)
            if self._chance(0.05)
            else self._level(second)
        )

    def _symbol(self) -> str | None:
        return (
            self.random.choice([None, ""])
            if self._chance(0.04)
            else self.random.choice(SYMBOLS)
        )

    def _numbers(self, count: int) -> list[int]:
        return self.random.sample(range(10**12), count)

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.choices(rows, k=len(rows) // 10) + rows[:1] * 20

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability


def write_edge_case_data(folder: Path, seed: int = 1) -> str:
    generator = EdgeCaseRowGenerator(seed)
    return write_data(
        folder, **{name: getattr(generator, name)() for name in schemas.TABLE_SCHEMAS}
    )


def write_data(folder: Path, **tables: list[tuple]) -> str:
    """Write each input table to Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)
