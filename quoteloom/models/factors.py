"""Common factors of daily returns, computed as the top singular vectors of the symbol-by-date matrix."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lag,
    max_by,
    signum,
    struct,
    unix_date,
)

from quoteloom.analytics.bars import daily_bars
from quoteloom.analytics.market import plausible_return
from quoteloom.sources.scratch import materialize
from quoteloom.sources.tables import literal_table, save_table

# Singular values at or below this fraction of the largest one are treated as noise.
RANK_TOLERANCE = 1e-6

# Extra vectors to iterate on, which speed up convergence when singular values are close together.
OVERSAMPLING_VECTORS = 9

# A factor has converged when its residual is this small relative to its squared singular value, up to rounding error.
CONVERGENCE_TOLERANCE = 1e-11
ROUNDING_TOLERANCE = 1e-13

FACTORS_SCHEMA = (
    "trade_date DATE, factor_no INT, factor_value DOUBLE, explained_share DOUBLE"
)


def fit_market_factors(
    stored_prices: DataFrame, folder: str, num_factors: int = 3
) -> DataFrame:
    """Return each symbol's exposure to the top ``num_factors`` factors and save their values as ``factors``.

    The factors are computed by block power iteration. The returns stay on the executors, and only
    a few date-indexed vectors are exchanged.
    """
    close = col("close_price")
    symbol_window = Window.partitionBy("stock_symbol").orderBy("trade_date")
    log_return = plausible_return(close, lag(close).over(symbol_window)).alias(
        "log_return"
    )
    returns = materialize(
        daily_bars(stored_prices)
        .select("stock_symbol", "trade_date", log_return)
        .dropna()
    )

    factors = literal_table(
        returns.sparkSession, _compute_top_factors(returns, num_factors), FACTORS_SCHEMA
    )
    exposures = materialize(
        returns.join(factors, "trade_date")
        .groupBy("stock_symbol", "factor_no", "explained_share")
        .agg(F.sum(col("log_return") * col("factor_value")).alias("exposure"))
    )
    # A singular vector's sign is arbitrary. Choose it so that the largest-magnitude exposure is positive.
    signs = exposures.groupBy("factor_no").agg(
        signum(max_by("exposure", struct(F.abs("exposure"), "exposure"))).alias("sign")
    )
    signed_factors = factors.join(signs, "factor_no").withColumn(
        "factor_value", col("factor_value") * col("sign")
    )
    save_table(signed_factors.select(factors.columns), f"{folder}/factors")
    return exposures.join(signs, "factor_no").select(
        "stock_symbol",
        "factor_no",
        (col("exposure") * col("sign")).alias("exposure"),
        "explained_share",
    )


def _compute_top_factors(returns: DataFrame, num_factors: int) -> list[tuple]:
    daily_totals = sorted(
        returns.groupBy("trade_date").agg(F.sum(col("log_return") ** 2)).collect()
    )
    dates = [date for date, _ in daily_totals]
    total_sum_squares = sum(sum_squares for _, sum_squares in daily_totals)
    if not total_sum_squares:
        return []
    entry = struct(unix_date("trade_date").alias("day"), "log_return")
    returns_by_symbol = returns.groupBy("stock_symbol").agg(
        collect_list(entry).alias("row")
    )
    matrix = materialize(returns_by_symbol.select("row.day", "row.log_return"))
    eigenvalues, vectors = _compute_top_singular_vectors(
        matrix, np.array(dates, dtype="datetime64[D]").astype(int), num_factors
    )
    return [
        (date, factor_no, float(value), float(eigenvalue / total_sum_squares))
        for factor_no, (eigenvalue, vector) in enumerate(
            zip(eigenvalues, vectors.T, strict=True), 1
        )
        if eigenvalue > RANK_TOLERANCE**2 * eigenvalues[0]
        for date, value in zip(dates, vector, strict=True)
    ]


def _compute_top_singular_vectors(
    matrix: DataFrame, days: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` squared singular values and their right singular vectors, iterating to convergence.

    Each iteration is a Rayleigh-Ritz step on the span of the current vectors, their residuals and the
    previous vectors (LOBPCG). See Knyazev, "Toward the Optimal Preconditioned Eigensolver" (2001).
    """
    block_size = k + OVERSAMPLING_VECTORS
    subspace = np.random.default_rng(0).standard_normal((len(days), 3 * block_size))
    prev_vectors = subspace[:, :block_size]
    while True:
        basis, _ = np.linalg.qr(subspace)
        product = _gram_product(matrix, days, basis)
        eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
        eigenvalues = eigenvalues[::-1][:block_size]
        rotation = rotation[:, ::-1][:, :block_size]
        vectors = basis @ rotation
        residuals = product @ rotation - vectors * eigenvalues
        if (
            np.linalg.norm(residuals, axis=0)
            <= CONVERGENCE_TOLERANCE * eigenvalues + ROUNDING_TOLERANCE * eigenvalues[0]
        )[:k].all():
            return eigenvalues[:k], vectors[:, :k]
        subspace = np.hstack([vectors, residuals, prev_vectors])
        prev_vectors = vectors


def _gram_product(matrix: DataFrame, days: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where each row of ``matrix`` holds one sparse row of ``A``."""

    def multiply_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        product = np.zeros_like(basis)
        for batch in batches:
            rows = np.repeat(np.arange(len(batch)), batch["day"].map(len))
            columns = days.searchsorted(np.concatenate(batch["day"]))
            values = np.concatenate(batch["log_return"])
            for vector, result in zip(basis.T, product.T, strict=True):
                result += np.bincount(
                    columns,
                    values * np.bincount(rows, values * vector[columns])[rows],
                    len(days),
                )
        nonzero_indices = np.flatnonzero(product)
        yield pd.DataFrame(
            {"cell": nonzero_indices, "value": product.flat[nonzero_indices]}
        )

    partial_products = matrix.mapInPandas(
        multiply_partition, "cell BIGINT, value DOUBLE"
    )
    cell_sums = (
        partial_products.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    product = np.zeros_like(basis)
    product.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return product
