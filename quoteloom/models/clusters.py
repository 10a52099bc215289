"""K-means clustering of symbols by the magnitude and frequency of their price moves."""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bit_xor,
    col,
    count,
    floor,
    lit,
    stddev_pop,
    struct,
    xxhash64,
)

from quoteloom.analytics.market import LEAST_RETURNS, window_returns
from quoteloom.sources.scratch import materialize
from quoteloom.sources.tables import literal_table, save_table

FEATURES = ("mean_move", "flat_share")
SCALING_AGGREGATES = {"mean": avg, "deviation": stddev_pop, "min": F.min, "max": F.max}

# Centroid initialization runs on a grid with at most this many steps per feature.
GRID_STEPS = 128
NUM_STARTS = 32

# A feature is treated as constant if its standard deviation is at most this fraction of its mean.
CONSTANT_TOLERANCE = 1e-12


def compute_behaviour_features(ticks: DataFrame) -> DataFrame:
    """Compute the mean absolute return and the fraction of zero returns for each symbol with enough returns."""
    features = (
        window_returns(ticks)
        .groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            avg(F.abs("log_return")).alias("mean_move"),
            avg((col("log_return") == 0).cast("double")).alias("flat_share"),
        )
    )
    return features.filter(col("return_count") >= LEAST_RETURNS)


def cluster_symbols(
    features: DataFrame, output_dir: str, k: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each symbol a ``cluster_no``, and save the ``scaling`` and standardized ``centres`` tables.

    A bad initialization can leave k-means in a poor local optimum, so multiple initializations run
    on a small weighted grid of the symbols and the best is refined on the full dataset.
    """
    features = materialize(features)
    stat_cols = [
        agg_func(name).alias(f"{name}_{stat}")
        for name in FEATURES
        for stat, agg_func in SCALING_AGGREGATES.items()
    ]
    scaling = save_table(
        features.agg(*stat_cols).fillna(0.0), f"{output_dir}/scaling"
    ).first()

    scaled_cols, bin_cols = [], []
    for name in FEATURES:
        mean, stddev, low, high = (
            scaling[f"{name}_{stat}"] for stat in SCALING_AGGREGATES
        )
        has_variance = stddev > CONSTANT_TOLERANCE * abs(mean)
        scaled_cols.append((col(name) - mean) * (1 / stddev if has_variance else 0.0))
        bin_cols.append(
            floor(
                (col(name) - low) * (GRID_STEPS / (high - low) if has_variance else 0.0)
            )
        )

    grid = features.groupBy(bin_cols).agg(
        array(*map(avg, scaled_cols)).alias("point"), count("*").alias("weight")
    )
    centroids = _refine_centroids(
        features,
        scaled_cols,
        _select_initial_centroids(
            sorted(grid.select("point", "weight").collect()), k, seed
        ),
        k,
    )
    rows = [(cluster_no, *centroid) for cluster_no, centroid in enumerate(centroids)]
    schema = ", ".join(["cluster_no INT", *(f"{name} DOUBLE" for name in FEATURES)])
    literal_table(features.sparkSession, rows, schema).write.parquet(
        f"{output_dir}/centres"
    )
    return features.withColumn(
        "cluster_no", _nearest_centroid(scaled_cols, centroids)["cluster_no"]
    )


def _nearest_centroid(
    scaled_cols: list[Column], centroids: list[list[float]]
) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster_no``."""
    candidates = [
        struct(
            sum(
                (column - coord) ** 2
                for column, coord in zip(scaled_cols, centroid, strict=True)
            ).alias("distance"),
            lit(cluster_no).alias("cluster_no"),
        )
        for cluster_no, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def _refine_centroids(
    features: DataFrame, scaled_cols: list[Column], centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all symbols until a cluster assignment repeats.

    Until then, each iteration lowers the cost, which guarantees termination. The centroid of a missing
    or empty cluster is reinitialized at the symbol farthest from its own centroid.
    """
    seen_assignments = set()
    while True:
        clusters = sorted(
            features.withColumn("nearest", _nearest_centroid(scaled_cols, centroids))
            .groupBy("nearest.cluster_no")
            .agg(
                array(*map(avg, scaled_cols)).alias("mean"),
                F.max(
                    struct("nearest.distance", array(*scaled_cols).alias("point"))
                ).alias("farthest"),
                bit_xor(xxhash64("symbol")).alias("members"),
            )
            .collect()
        )
        assignment = tuple((row.cluster_no, row.members) for row in clusters)
        if not clusters or assignment in seen_assignments:
            return centroids
        seen_assignments.add(assignment)
        new_centroids = [row.mean for row in clusters]
        farthest = max(row.farthest for row in clusters)
        if len(new_centroids) < k and farthest.distance > CONSTANT_TOLERANCE**2:
            new_centroids.append(farthest.point)
        centroids = new_centroids


def _select_initial_centroids(grid: list[Row], k: int, seed: int) -> list[list[float]]:
    """Return the lowest-cost centroids from repeated runs of k-means++ and Lloyd's algorithm on weighted points."""
    if not grid:
        return [[0.0] * len(FEATURES)]
    points = np.array([row.point for row in grid])
    weights = np.array([row.weight for row in grid], dtype=float)
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    def run_kmeans() -> list[np.ndarray]:
        centroids, sampling_weights = [], weights
        while len(centroids) < k and sampling_weights.sum() > 0:
            centroids.append(
                rng.choice(points, p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        seen_assignments = set()
        while (
            labels := squared_distances(centroids).argmin(axis=1)
        ).tobytes() not in seen_assignments:
            seen_assignments.add(labels.tobytes())
            centroids = [
                np.average(points, axis=0, weights=weights * (labels == label))
                for label in np.unique(labels)
            ]
        return centroids

    candidates = (run_kmeans() for _ in range(NUM_STARTS))
    best_centroids = min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
    return sorted(centroid.tolist() for centroid in best_centroids)
