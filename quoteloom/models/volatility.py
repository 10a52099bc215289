"""Per-symbol GARCH(1, 1) models of volatility clustering in minute returns.

The variance of the next return is ``(1 - alpha - beta) * long_run + alpha * return ** 2 + beta * variance``,
where ``long_run`` is the symbol's mean squared return. The model has a one-day lookback: each date's
initial variance comes from running the recurrence over the previous date's returns, starting at the
long-run variance. Fitting and forecasting both use this rule. The log likelihood is then a sum over
pairs of dates, so a symbol's history can be distributed across tasks regardless of its length.
"""

import math
from itertools import product
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expm1,
    get,
    lag,
    lit,
    max_by,
    pandas_udf,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from quoteloom.analytics.bars import minute_returns
from quoteloom.sources.scratch import materialize
from quoteloom.sources.tables import save_table

MIN_RETURNS = 30

# The grid search runs over the log-odds of the persistence (alpha + beta) and of alpha's share of it.
# Each round centres the grid on the best parameters so far and uses the next spacing.
INITIAL_PARAMS = (2.0, -2.0)
GRID_SPACINGS = (1.2, 0.4, 0.13, 0.04)
GRID_OFFSETS = list(product(range(-3, 4), repeat=2))


def evaluate_garch_by_day(
    days: list[np.ndarray],
    alpha: np.ndarray,
    beta: np.ndarray,
    initial_variance: np.ndarray | float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Gaussian log likelihood and final variance for each day (rows) and candidate (columns).

    Each day is an array of squared returns normalized by the long-run variance. The recurrence is
    vectorized over days and candidates, and advances one minute at a time from ``initial_variance``.
    """
    lengths = np.array([len(day) for day in days])
    squared_returns = np.concatenate(days)
    offsets = np.cumsum(lengths) - lengths
    log_likelihood = np.zeros_like(alpha)
    variance = initial_variance * np.ones_like(alpha)
    for minute in range(lengths.max()):
        active_days = np.flatnonzero(lengths > minute)
        squared_return = squared_returns[offsets[active_days] + minute, None]
        current_variance = variance[active_days]
        log_likelihood[active_days] -= (
            np.log(current_variance) + squared_return / current_variance
        ) / 2
        variance[active_days] = (
            1
            + alpha[active_days] * (squared_return - 1)
            + beta[active_days] * (current_variance - 1)
        )
    return log_likelihood, variance


def fit(stored_prices: DataFrame) -> DataFrame:
    """Fit a maximum likelihood model per symbol with a usable price; parameters are null if it has too few returns.

    Returns that more than double or halve the price are treated as bad prints and excluded.
    """
    squared_return = when(
        F.abs("log_return") <= math.log(2), col("log_return") ** 2
    ).alias("square")
    ordered_squares = array_compact(
        sort_array(collect_list(struct("minute_start", squared_return)))["square"]
    )
    prev_squares = lag("squares").over(
        Window.partitionBy("stock_symbol").orderBy("trade_date")
    )
    daily_squares = materialize(
        minute_returns(stored_prices)
        .groupBy("stock_symbol", "trade_date")
        .agg(ordered_squares.alias("squares"), F.sum(squared_return).alias("total"))
        .withColumn("squares_before", coalesce(prev_squares, array()))
    )
    return_count = F.sum(size("squares"))
    symbol_stats = materialize(
        daily_squares.groupBy("stock_symbol").agg(
            F.max("trade_date").alias("last_date"),
            return_count.alias("return_count"),
            ceil(return_count / count("*")).alias("returns_per_day"),
            try_divide(F.sum("total"), return_count).alias("long_run_variance"),
        )
    )
    has_min_returns = col("return_count") >= MIN_RETURNS
    long_run = col("long_run_variance")
    best_fit = symbol_stats.where(has_min_returns & (long_run > 0)).select(
        "stock_symbol", long_run, lit(list(INITIAL_PARAMS)).alias("point")
    )
    for spacing in GRID_SPACINGS:
        best_fit = materialize(
            _search_local_grid(
                daily_squares,
                best_fit.select("stock_symbol", long_run, "point"),
                spacing,
            )
        )

    # With constant variance the n normalized squared returns average 1, so the baseline log likelihood is -n / 2.
    is_clustered = coalesce(col("likelihood") > -col("return_count") / 2, lit(False))
    persistence, alpha_share = (1 / (1 + exp(-col("point")[axis])) for axis in (0, 1))
    estimates = {
        "alpha": (persistence * alpha_share, 0.0),
        "beta": (persistence * (1 - alpha_share), 0.0),
        "next_variance": (col("variance") * long_run, long_run),
    }
    model_cols = [
        when(is_clustered, fitted).when(has_min_returns, baseline).alias(name)
        for name, (fitted, baseline) in estimates.items()
    ]
    return symbol_stats.join(
        best_fit.drop("long_run_variance"), "stock_symbol", "left"
    ).select(*symbol_stats.columns, *model_cols)


def forecast(models: DataFrame, confidence: float = 0.99) -> DataFrame:
    """Forecast each symbol's next-day volatility and value at risk, assuming a day of average length.

    The variance after the last return decays towards the long-run variance by a factor of ``alpha + beta`` per step.
    ``value_at_risk`` is the loss, as a fraction of the price, that is exceeded with probability ``1 - confidence``.
    """
    horizon = col("returns_per_day")
    long_run = col("long_run_variance")
    persistence = col("alpha") + col("beta")
    excess_variance = (
        (col("next_variance") - long_run)
        * (1 - persistence**horizon)
        / (1 - persistence)
    )
    volatility = sqrt(horizon * long_run + excess_variance)
    return models.select(
        "stock_symbol",
        "last_date",
        "return_count",
        "alpha",
        "beta",
        sqrt(horizon * long_run).alias("usual_volatility"),
        volatility.alias("forecast_volatility"),
        (-expm1(-NormalDist().inv_cdf(confidence) * volatility)).alias("value_at_risk"),
    )


def fit_and_forecast(stored_prices: DataFrame, folder: str) -> DataFrame:
    """Fit and save the ``models``, then return their forecasts."""
    return forecast(save_table(fit(stored_prices), f"{folder}/models"))


def _search_local_grid(
    daily_squares: DataFrame, grid_centres: DataFrame, spacing: float
) -> DataFrame:
    """Return each symbol's best ``point`` on a grid around its centre, with its ``likelihood`` and next ``variance``."""
    offsets = spacing * np.array(GRID_OFFSETS)

    @pandas_udf("likelihood ARRAY<DOUBLE>, variance ARRAY<DOUBLE>")
    def evaluate_grid(
        prev_squares: pd.Series,
        squares: pd.Series,
        long_run: pd.Series,
        centre: pd.Series,
    ) -> pd.DataFrame:
        persistence, alpha_share = np.moveaxis(
            1 / (1 + np.exp(-(np.stack(centre)[:, None] + offsets))), 2, 0
        )
        params = (persistence * alpha_share, persistence * (1 - alpha_share))
        normalized_squares = list(map(np.divide, squares, long_run))
        _, initial_variance = evaluate_garch_by_day(
            list(map(np.divide, prev_squares, long_run)), *params, 1.0
        )
        log_likelihood, _ = evaluate_garch_by_day(
            normalized_squares, *params, initial_variance
        )
        _, next_variance = evaluate_garch_by_day(normalized_squares, *params, 1.0)
        return pd.DataFrame(
            {"likelihood": list(log_likelihood), "variance": list(next_variance)}
        )

    daily_scores = evaluate_grid(
        "squares_before", "squares", "long_run_variance", "point"
    ).alias("day")
    trials = (
        daily_squares.join(grid_centres, "stock_symbol")
        .select(*grid_centres.columns, "trade_date", daily_scores)
        .select(
            "*",
            posexplode(arrays_zip("day.likelihood", "day.variance")).alias(
                "entry", "trial"
            ),
        )
        .groupBy(*grid_centres.columns, "entry")
        .agg(
            F.sum("trial.likelihood").alias("likelihood"),
            max_by("trial.variance", "trade_date").alias("variance"),
        )
    )
    best_trials = trials.groupBy(*grid_centres.columns).agg(
        F.max(struct("likelihood", "entry", "variance")).alias("best")
    )
    best_point = [
        col("point")[axis] + get(lit(offsets[:, axis].tolist()), "best.entry")
        for axis in (0, 1)
    ]
    return best_trials.select(
        "stock_symbol", "long_run_variance", array(*best_point).alias("point"), "best.*"
    )
