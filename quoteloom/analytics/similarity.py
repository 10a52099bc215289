"""Approximate nearest-neighbour search for symbols with similar returns, avoiding an all-pairs comparison.

Each symbol's returns are compressed into a count sketch that approximately preserves cosine similarity.
The sketches are clustered into cells, as in an inverted file (IVF) index, and each query probes only its
nearest cells. Candidate pairs are then re-ranked by exact cosine similarity on the full returns.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    pandas_udf,
    percentile,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from quoteloom.analytics.market import LEAST_RETURNS, window_returns
from quoteloom.functions.columns import floor_div
from quoteloom.operators.groups import top_n
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.moments import PAIR, pair_moments
from quoteloom.sources.scratch import materialize

SKETCH_DIMENSIONS = 2_048

# Four standard errors of an estimated cosine after the Fisher z-transform, which makes the error uniform.
SKETCH_MARGIN = 4 / math.sqrt(SKETCH_DIMENSIONS)

CLUSTERING_STEPS = 3

# Number of symbols sampled for the brute-force search that calibrates how many cells to probe.
TRIAL_SYMBOLS = 256


@dataclass(frozen=True)
class NeighbourSearch:
    """Find each symbol's ``count`` nearest neighbours with cosine similarity of at least ``least_similarity``.

    The number of cells to probe is calibrated on a sample to reach the target ``recall``. The average
    cell size is the larger of ``cell_size`` and the square root of the symbol count, which limits the
    number of centroids sent to each task. A task compares at most about ``tile_size`` query symbols
    with ``tile_size`` indexed symbols.
    """

    count: int = 5
    least_similarity: float = 0.3
    recall: float = 0.95
    cell_size: int = 32
    tile_size: int = 1_024
    seed: int = 0

    def run(self, series: DataFrame, value_col: str) -> DataFrame:
        """Return ranked neighbours from ``(symbol, slot, value_col)`` rows, treating missing slots as zero."""
        sketches = materialize(self.sketches(series, value_col))
        candidates = materialize(
            self._shortlist(
                materialize(self._compare_in_cells(self.visits(sketches), sketches))
            )
        )
        norms = sketches.select("symbol", "length")
        scored_pairs = (
            pair_moments(candidates, series, value_col)
            .join(norms.toDF("symbol_a", "length_a"), "symbol_a")
            .join(norms.toDF("symbol_b", "length_b"), "symbol_b")
            .select(*PAIR, col("sum_ab") / (col("length_a") * col("length_b")))
            .toDF("symbol", "neighbour", "similarity")
            # Round so that equal similarities tie regardless of floating-point summation order.
            .withColumn("similarity", F.round("similarity", 13))
            .where(col("similarity") >= self.least_similarity)
        )
        rank_order = [desc("similarity"), asc("neighbour")]
        ranked = top_n(
            scored_pairs,
            ["symbol"],
            rank_order,
            self.count,
            "neighbour_rank",
            salt="neighbour",
        )
        return ranked.select("symbol", "neighbour", "neighbour_rank", "similarity")

    def sketches(self, series: DataFrame, value_col: str) -> DataFrame:
        """Return each symbol's L2 norm (``length``) and its unit-normalized count ``sketch``."""

        @pandas_udf("ARRAY<FLOAT>")
        def to_unit_vector(buckets: pd.Series, sums: pd.Series) -> pd.Series:
            vectors = (
                np.bincount(b, s, SKETCH_DIMENSIONS)
                for b, s in zip(buckets, sums, strict=True)
            )
            return pd.Series(
                [
                    (vector / (np.linalg.norm(vector) or 1)).astype(np.float32)
                    for vector in vectors
                ]
            )

        # Each block of slots shares one circular shift, so slots in the same block never collide.
        shift = F.hash(floor_div("slot", SKETCH_DIMENSIONS), lit(self.seed))
        bucket = pmod(col("slot") + shift, lit(SKETCH_DIMENSIONS)).alias("cell")
        sign = pmod(xxhash64("slot", lit(self.seed)), lit(2)) * 2 - 1
        bucket_totals = series.groupBy("symbol", bucket).agg(
            F.sum(sign * col(value_col)).alias("sum"),
            F.sum(col(value_col) ** 2).alias("squares"),
        )
        per_symbol = bucket_totals.groupBy("symbol").agg(
            collect_list(struct("cell", "sum")).alias("cells"),
            sqrt(F.sum("squares")).alias("length"),
        )
        return per_symbol.select(
            "symbol",
            "length",
            to_unit_vector("cells.cell", "cells.sum").alias("sketch"),
        )

    def visits(self, sketches: DataFrame) -> DataFrame:
        """Return one row per ``symbol`` and probed ``cell``; ``is_resident`` marks the cell that indexes it."""
        # Ties are broken by symbol, so only the first few symbols with identical sketches can be neighbours.
        hashes = sketches.select("symbol", xxhash64("sketch").alias("shape"))
        eligible = materialize(
            top_n(
                hashes,
                ["shape"],
                [asc("symbol")],
                self.count + 1,
                "copy_no",
                salt="symbol",
            )
        )
        indexed = sketches.join(eligible, "symbol", "left_semi")
        index_size = eligible.count()
        centroids = self._sample(
            indexed, math.ceil(index_size / max(self.cell_size, math.sqrt(index_size)))
        )
        for _ in range(CLUSTERING_STEPS if len(centroids) > 1 else 0):
            centroids = _update_centroids(indexed, centroids)
        n_probes = self._probes_needed(indexed, centroids) if len(centroids) > 1 else 1
        probes = sketches.select(
            "symbol",
            posexplode(_nearest_cells(centroids, n_probes)).alias("turn", "cell"),
        )
        is_indexed = (col("turn") == 0) & col("copy_no").isNotNull()
        joined = probes.join(eligible, "symbol", "left")
        return materialize(
            joined.select("symbol", "cell", is_indexed.alias("is_resident"))
        )

    def _sample(self, sketches: DataFrame, size: int, draw: int = 0) -> np.ndarray:
        sampled = (
            sketches.orderBy(xxhash64("symbol", lit(self.seed), lit(draw)))
            .limit(size)
            .toArrow()
        )
        return (
            sampled["sketch"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, SKETCH_DIMENSIONS)
        )

    def _probes_needed(self, indexed: DataFrame, centroids: np.ndarray) -> int:
        """Estimate how many cells to probe for the target recall, using brute-force search on sampled queries."""
        queries = self._sample(indexed, TRIAL_SYMBOLS, draw=1)
        k = self.count
        threshold = self.least_similarity
        cell_ranks = np.argsort(np.argsort(-queries @ centroids.T, kind="stable"))

        def find_nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                vectors = np.stack(batch["sketch"])
                cosines = queries @ vectors.T
                assigned_cells = (vectors @ centroids.T).argmax(axis=1)
                rows, cols = np.nonzero(
                    cosines
                    >= np.maximum(np.sort(cosines)[:, -k - 1 :][:, :1], threshold)
                )
                yield pd.DataFrame(
                    {
                        "trial": rows,
                        "cosine": cosines[rows, cols],
                        "turn": cell_ranks[rows, assigned_cells[cols]],
                    }
                )

        matches = indexed.mapInPandas(find_nearest, "trial INT, cosine FLOAT, turn INT")
        # Skip the top match, which is the query symbol itself.
        neighbours = top_n(
            matches, ["trial"], [desc("cosine")], k + 1, "place", salt="cosine"
        ).where("place > 1")
        return 1 + math.ceil(
            neighbours.agg(percentile("turn", self.recall)).first()[0] or 0
        )

    def _compare_in_cells(self, probes: DataFrame, sketches: DataFrame) -> DataFrame:
        """Return each cell's candidate pairs with ``closeness``, the Fisher z-transform of their estimated cosine."""
        filters = {"visitor": lit(True), "resident": col("is_resident")}
        splits = [
            ceil(count_if(cond) / self.tile_size).alias(f"{side}_parts")
            for side, cond in filters.items()
        ]
        sized = lookup_join(
            probes, probes.groupBy("cell").agg(*splits), ["cell"]
        ).where("resident_parts > 0")

        def to_tiles(side: str, other_side: str) -> DataFrame:
            """Hash-partition one side of each cell and replicate its rows for every partition of the other side."""
            return sized.where(filters[side]).select(
                "symbol",
                "cell",
                lit(side).alias("side"),
                pmod(xxhash64("symbol"), f"{side}_parts").alias(f"{side}_part"),
                explode(sequence(lit(0), col(f"{other_side}_parts") - 1)).alias(
                    f"{other_side}_part"
                ),
            )

        tiles = (
            to_tiles("visitor", "resident")
            .unionByName(to_tiles("resident", "visitor"))
            .join(sketches, "symbol")
        )
        k, threshold = self.count, self.least_similarity
        return tiles.groupBy("cell", "visitor_part", "resident_part").applyInPandas(
            lambda tile: _find_candidate_pairs(tile, k, threshold),
            "symbol_a STRING, symbol_b STRING, closeness DOUBLE",
        )

    def _shortlist(self, pairs: DataFrame) -> DataFrame:
        """Keep pairs scoring at least a symbol's k-th best score across all cells, minus the sketch error margin."""
        top_pairs = top_n(
            pairs,
            ["symbol_a"],
            [desc("closeness")],
            self.count,
            "place",
            salt="symbol_b",
        )
        thresholds = top_pairs.groupBy("symbol_a").agg(
            (F.min("closeness") - SKETCH_MARGIN).alias("bar")
        )
        return (
            lookup_join(pairs, thresholds, ["symbol_a"])
            .where(col("closeness") >= col("bar"))
            .select(*PAIR)
        )


def similar_symbols(
    ticks: DataFrame, search: NeighbourSearch | None = None
) -> DataFrame:
    """Find nearest neighbours by five-second returns among symbols with enough non-zero returns."""
    returns = materialize(window_returns(ticks).where(col("log_return") != 0))
    active = returns.groupBy("symbol").count().where(col("count") >= LEAST_RETURNS)
    return (search or NeighbourSearch()).run(
        returns.join(materialize(active), "symbol", "left_semi"), "log_return"
    )


def _nearest_cells(centroids: np.ndarray, n_probes: int) -> Column:
    """Return the ``n_probes`` cells whose centroids are nearest to the ``sketch`` column, nearest first."""

    @pandas_udf("ARRAY<BIGINT>")
    def rank_cells(sketch: pd.Series) -> pd.Series:
        return pd.Series(
            list(
                np.argsort(-np.stack(sketch) @ centroids.T, kind="stable")[:, :n_probes]
            )
        )

    return rank_cells("sketch")


def _update_centroids(sketches: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one spherical k-means iteration, pre-aggregating before the shuffle and dropping empty cells."""

    def sum_cells(pdf: pd.DataFrame) -> pd.DataFrame:
        sums = [
            (cell, np.stack(group).sum(axis=0))
            for cell, group in pdf.groupby("cell")["sketch"]
        ]
        return pd.DataFrame(sums, columns=["cell", "sketch"])

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield sum_cells(
                batch.assign(
                    cell=(np.stack(batch["sketch"]) @ centroids.T).argmax(axis=1)
                )
            )

    ddl = "cell BIGINT, sketch ARRAY<FLOAT>"
    cells = (
        sketches.mapInPandas(assign, ddl)
        .groupBy("cell")
        .applyInPandas(sum_cells, ddl)
        .toArrow()
        .sort_by("cell")
    )
    sums = (
        cells["sketch"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, SKETCH_DIMENSIONS)
    )
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)


def _find_candidate_pairs(
    tile: pd.DataFrame, k: int, min_similarity: float
) -> pd.DataFrame:
    """Return the pairs in a tile that could be in a query's top ``k``, allowing for sketch error."""
    queries, indexed = (tile[tile["side"] == side] for side in ("visitor", "resident"))
    if queries.empty or indexed.empty:
        return pd.DataFrame()
    cosines = np.stack(queries["sketch"]).astype(float) @ np.stack(indexed["sketch"]).T
    scores = np.arctanh(np.clip(cosines, -1 + 1e-6, 1 - 1e-6))
    symbols_a = queries["symbol"].to_numpy()
    symbols_b = indexed["symbol"].to_numpy()
    scores[symbols_a[:, None] == symbols_b] = -np.inf
    kth_score = np.sort(scores)[:, -k:][:, :1]
    rows, cols = np.nonzero(
        scores >= np.maximum(math.atanh(min_similarity), kth_score) - SKETCH_MARGIN
    )
    return pd.DataFrame(
        {
            "symbol_a": symbols_a[rows],
            "symbol_b": symbols_b[cols],
            "closeness": scores[rows, cols],
        }
    )
