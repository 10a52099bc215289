"""Detection of threshold moves relative to an anchor price that resets after each move.

Whether a row is a move depends on all earlier rows, but a key can still be split across tasks. For any
initial anchor, a block's first move occurs at a new high or low of that block, and later moves depend
only on that one. Each block is therefore summarized by its final anchor for each such high and low.
The summaries are chained to find each block's initial anchor, and all blocks are then scanned in parallel.
"""

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    pandas_udf,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from quoteloom.functions.columns import floor_div
from quoteloom.functions.ticks import ARRIVAL_ORDER
from quoteloom.operators.scan import position, scan_in_time
from quoteloom.sources.scratch import materialize

BLOCK_ROWS = 50_000


def detect_threshold_moves(
    ticks: DataFrame, up: float, down: float, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the ticks at or beyond ``up`` or ``down`` times their symbol's anchor, with that ``anchor_price``.

    Each such tick's price becomes the next anchor. The initial anchor is the ``anchor`` column or,
    if that is null, the symbol's first price. Prices must be positive. ``ticks`` is read twice.
    """

    @pandas_udf("records ARRAY<DOUBLE>, exits ARRAY<DOUBLE>")
    def summarize_blocks(blocks: pd.Series) -> pd.DataFrame:
        summaries = [
            compute_block_transitions(block.tolist(), up, down) for block in blocks
        ]
        return pd.DataFrame(summaries, columns=["records", "exits"])

    @pandas_udf("ARRAY<STRUCT<index: INT, anchor_price: DOUBLE>>")
    def scan_blocks(blocks: pd.Series, anchors: pd.Series) -> pd.Series:
        return pd.Series(
            [
                scan_price_moves(block.tolist(), anchor, up, down)
                for block, anchor in zip(blocks, anchors, strict=True)
            ]
        )

    numbered_ticks = scan_in_time(ticks, ["symbol"], ARRIVAL_ORDER, number=position())
    blocks = materialize(
        numbered_ticks.groupBy(
            "symbol", floor_div(col("number") - 1, block_rows).alias("block")
        ).agg(
            sort_array(collect_list(struct(*ARRIVAL_ORDER, "price"))).alias("ticks"),
            F.max("anchor").alias("anchor"),
        )
    )
    prices = col("ticks.price")
    # A partial block is always a symbol's last, so only full blocks need a summary.
    summary = summarize_blocks(
        when(size(prices) == block_rows, prices).otherwise(array())
    ).alias("summary")
    initial_anchors = (
        blocks.select(
            "symbol", "block", coalesce("anchor", prices[0]).alias("anchor"), summary
        )
        .select("symbol", "block", "anchor", "summary.*")
        .repartition("symbol")
        .sortWithinPartitions("symbol", "block")
        .mapInPandas(
            lambda batches: _propagate_anchors(batches, up, down),
            "symbol STRING, block BIGINT, anchor DOUBLE",
        )
    )
    scanned = (
        blocks.drop("anchor")
        .join(initial_anchors, ["symbol", "block"])
        .withColumn("moves", scan_blocks(prices, "anchor"))
    )
    move_ticks = transform(
        "moves",
        lambda move: col("ticks")[move["index"]].withField(
            "anchor_price", move["anchor_price"]
        ),
    )
    return scanned.select("symbol", inline(move_ticks))


def scan_price_moves(
    prices: list[float], anchor: float, up: float, down: float
) -> list[dict]:
    """Return the index of each move and the anchor price it was measured against."""
    moves = []
    for index, price in enumerate(prices):
        if price >= anchor * up or price <= anchor * down:
            moves.append({"index": index, "anchor_price": anchor})
            anchor = price
    return moves


def compute_block_transitions(
    prices: list[float], up: float, down: float
) -> tuple[list[float], list[float]]:
    """Return a block's new highs and lows in order, and for each the final anchor if it is the first move.

    The block is scanned in reverse, with monotonic stacks tracking the new highs and lows of the suffix.
    """
    final_anchors = list(prices)
    highs: list[int] = []
    lows: list[int] = []
    for index in reversed(range(len(prices))):
        price = prices[index]
        num_above = bisect_right(highs, -price * up, key=lambda i: -prices[i])
        num_below = bisect_right(lows, price * down, key=prices.__getitem__)
        if (
            next_moves := highs[num_above - 1 : num_above]
            + lows[num_below - 1 : num_below]
        ):
            final_anchors[index] = final_anchors[min(next_moves)]
        while highs and prices[highs[-1]] <= price:
            highs.pop()
        while lows and prices[lows[-1]] >= price:
            lows.pop()
        highs.append(index)
        lows.append(index)
    extrema_indices = sorted({*highs, *lows})
    return [prices[index] for index in extrema_indices], [
        final_anchors[index] for index in extrema_indices
    ]


def _propagate_anchors(
    batches: Iterator[pd.DataFrame], up: float, down: float
) -> Iterator[pd.DataFrame]:
    """Yield each block's initial anchor, given block summaries sorted by symbol and block."""
    anchor = None
    for batch in batches:
        initial_anchors = []
        for summary in batch.itertuples():
            anchor = summary.anchor if summary.block == 0 else anchor
            initial_anchors.append(anchor)
            crossings = np.flatnonzero(
                (summary.records >= anchor * up) | (summary.records <= anchor * down)
            )
            anchor = summary.exits[crossings[0]] if len(crossings) else anchor
        yield batch[["symbol", "block"]].assign(anchor=initial_anchors)
