"""Queries based on sketches or fitted models."""

from pyspark.sql import DataFrame, SparkSession

from quoteloom.analytics import sketches
from quoteloom.models import (
    autoregression,
    backtest,
    clusters,
    direction,
    factors,
    recommendations,
    volatility,
)
from quoteloom.plans import sql
from quoteloom.sources.scratch import new_scratch_path
from quoteloom.sources.tables import read_table, save_table


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily price distribution in bounded memory."""
    return sketches.price_quantiles(read_table(spark, data_dir, "ticks"))


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's daily and overall distinct trade counts from stored daily sketches."""
    daily_sketches = sketches.trade_sketches(read_table(spark, data_dir, "ticks"))
    return sketches.estimate_distinct_trades(
        save_table(daily_sketches, new_scratch_path(spark, "trade-sketches"))
    )


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's heavy-hitter symbols, with memory usage independent of symbol cardinality."""
    return sketches.heavy_hitter_symbols(read_table(spark, data_dir, "ticks"))


def return_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an autoregressive model of five-second returns for each symbol.

    The models are evaluated on the latest day against a zero-return baseline.
    """
    return autoregression.train_and_evaluate(
        read_table(spark, data_dir, "ticks"), new_scratch_path(spark, "return-forecast")
    )


RETURN_FORECAST_SQL = f"""
    WITH moves AS (SELECT symbol, window_end, 10000 * r AS r FROM {sql.WINDOW_RETURNS}),
    examples AS (
        SELECT m.symbol, m.r, a.r AS r1, b.r AS r2, a.window_end::DATE = max(a.window_end::DATE) OVER () AS is_test
        FROM moves m JOIN moves a ON a.symbol = m.symbol AND a.window_end = m.window_end - INTERVAL 5 SECOND
        JOIN moves b ON b.symbol = m.symbol AND b.window_end = m.window_end - INTERVAL 10 SECOND
    ),
    equations AS (
        SELECT symbol, count(*) AS train_count, sum(r1 * r1) + 1 AS a, sum(r1 * r2) AS b, sum(r2 * r2) + 1 AS d,
            sum(r * r1) AS u, sum(r * r2) AS v
        FROM examples WHERE NOT is_test GROUP BY symbol HAVING count(*) >= 10
    ),
    weights AS (
        SELECT *, (v - b * u / a) / (d - b * b / a) AS weight2, (u - b * weight2) / a AS weight1 FROM equations
    )
    SELECT symbol, train_count, count(r) AS test_count, weight1, weight2,
        sqrt(avg(pow(r - weight1 * r1 - weight2 * r2, 2))) AS test_error, sqrt(avg(r * r)) AS baseline_error
    FROM weights LEFT JOIN (SELECT * FROM examples WHERE is_test) USING (symbol) GROUP BY ALL
"""


def direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a single classifier for the probability that the next price move is upward, and score the latest day."""
    return direction.train_and_score(
        read_table(spark, data_dir, "ticks"), new_scratch_path(spark, "direction")
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols by trading behaviour to help choose polling rates and alert thresholds."""
    return clusters.cluster_symbols(
        clusters.compute_behaviour_features(read_table(spark, data_dir, "ticks")),
        new_scratch_path(spark, "clusters"),
    )


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three common factors to daily returns and estimate each symbol's factor exposures."""
    return factors.fit_market_factors(
        read_table(spark, data_dir, "stored_prices"), new_scratch_path(spark, "factors")
    )


def watch_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a symbol recommender on all watchlists and evaluate it on each subscriber's latest addition."""
    events = read_table(spark, data_dir, "watch_events")
    return recommendations.train_and_test(
        events, new_scratch_path(spark, "recommendations")
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model volatility clustering in each symbol's one-minute returns and forecast next-day price risk."""
    return volatility.fit_and_forecast(
        read_table(spark, data_dir, "stored_prices"),
        new_scratch_path(spark, "volatility"),
    )


def strategy_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a daily walk-forward backtest of each symbol's best moving-average strategy against buy-and-hold."""
    return backtest.backtest(
        read_table(spark, data_dir, "stored_prices"),
        new_scratch_path(spark, "backtest"),
    )
