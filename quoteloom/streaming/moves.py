"""Streaming jobs that detect price moves: either every change or only those that reach a threshold."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, min_by, struct, when

from quoteloom.functions.ticks import ARRIVAL_ORDER, positive_ticks, valid_ticks
from quoteloom.operators.anchors import detect_threshold_moves
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.scan import previous, scan_in_time
from quoteloom.sources.keyed import KeyedTable, KeyOrder
from quoteloom.sources.log import CommitLog
from quoteloom.streaming.job import StreamJob

TICK_SCHEMA = "seq BIGINT, symbol STRING, ingest_time TIMESTAMP"
ANCHORS_SCHEMA = (
    "symbol STRING, reached STRUCT<ingest_time: TIMESTAMP, seq: BIGINT>, anchor DOUBLE"
)


class MoveJob(StreamJob):
    """Compares each symbol's ticks, in arrival order, with its anchor (the price of its last move).

    Moves are appended to the ``moves`` table. The ``anchors`` table stores the anchor and the last
    processed tick as a high-water mark. Ticks at or before that mark are either redelivered or too
    late to process in order, and go to the ``skipped`` table.
    """

    def __init__(self, ticks: DataFrame, folder: str, schema: str):
        super().__init__(ticks.select("symbol", *ARRIVAL_ORDER, "price"), folder)
        self.moves = CommitLog(self.spark, f"{folder}/moves", schema)
        self.skipped = CommitLog(
            self.spark, f"{folder}/skipped", f"{TICK_SCHEMA}, price DOUBLE"
        )
        key_order = KeyOrder.by_hash("symbol")
        self.anchors = KeyedTable(
            self.spark, f"{folder}/anchors", ANCHORS_SCHEMA, ["symbol"], order=key_order
        )

    @abstractmethod
    def find_moves(self, ticks: DataFrame) -> DataFrame:
        """Detect moves in deduplicated ticks. Each tick has its symbol's ``anchor``, which is null for a new symbol."""

    def process(self, batch: DataFrame, label: str) -> None:
        arrival_key = struct(*ARRIVAL_ORDER)
        with_anchors = lookup_join(
            batch, self.anchors.matching(batch), ["symbol"], "left"
        )
        new_ticks = with_anchors.filter(
            col("reached").isNull() | (arrival_key > col("reached"))
        ).drop("reached")
        self.skipped.append(with_anchors.filter(arrival_key <= col("reached")), label)
        self.moves.append(self.find_moves(new_ticks.distinct()), label)

        symbol_state = new_ticks.groupBy("symbol").agg(
            F.max(arrival_key).alias("reached"),
            min_by(coalesce("anchor", "price"), arrival_key).alias("anchor"),
        )
        latest_moves = (
            self.moves.read(label)
            .groupBy("symbol")
            .agg(max_by("price", arrival_key).alias("moved_to"))
        )
        anchors = symbol_state.join(latest_moves, "symbol", "left").withColumn(
            "anchor", coalesce("moved_to", "anchor")
        )
        self.anchors.upsert(anchors, label)


class PriceChangeJob(MoveJob):
    """Emits each symbol's first tick and every tick that changes its price."""

    def __init__(self, ticks: DataFrame, folder: str):
        super().__init__(
            valid_ticks(ticks),
            folder,
            f"{TICK_SCHEMA}, price DOUBLE, previous_price DOUBLE",
        )

    def find_moves(self, ticks: DataFrame) -> DataFrame:
        lagged = scan_in_time(
            ticks, ["symbol"], ARRIVAL_ORDER, before=previous("price")
        )
        with_previous_price = lagged.withColumn(
            "previous_price", coalesce("before", "anchor")
        )
        return with_previous_price.filter(
            ~col("price").eqNullSafe(col("previous_price"))
        )


class PriceAlertJob(MoveJob):
    """Emits an alert when a symbol moves by ``percent`` from its last alert price or, initially, its first price."""

    def __init__(self, ticks: DataFrame, folder: str, percent: float = 1.0):
        super().__init__(
            positive_ticks(ticks),
            folder,
            f"{TICK_SCHEMA}, direction STRING, price DOUBLE, anchor_price DOUBLE",
        )
        self.percent = percent

    def find_moves(self, ticks: DataFrame) -> DataFrame:
        alerts = detect_threshold_moves(
            ticks, up=(100 + self.percent) / 100, down=(100 - self.percent) / 100
        )
        return alerts.withColumn(
            "direction",
            when(col("price") > col("anchor_price"), "up").otherwise("down"),
        )
