"""Logistic regression, pooled across symbols, for the probability that the next price move is up."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, lit, signum

from quoteloom.analytics.market import window_returns
from quoteloom.functions.times import slot_end
from quoteloom.models.holdout import split_train_test_by_day
from quoteloom.sources.scratch import materialize
from quoteloom.sources.tables import literal_table

FEATURES = ("intercept", "own_sign1", "own_sign2", "market_sign")

MAX_ITERATIONS = 50
CONVERGENCE_TOLERANCE = 1e-7


def build_examples(ticks: DataFrame) -> DataFrame:
    """Build an example per price move from the symbol's last two return signs and the market's last mean sign."""
    signs = materialize(
        window_returns(ticks, lags=2).select(
            "symbol",
            "slot",
            signum("log_return").alias("sign"),
            signum("lag1").alias("own_sign1"),
            signum("lag2").alias("own_sign2"),
        )
    )
    market_signs = signs.groupBy((col("slot") + 1).alias("slot")).agg(
        avg("sign").alias("market_sign")
    )
    moves = (
        signs.filter(col("sign") != 0)
        .join(materialize(market_signs), "slot", "left")
        .fillna(0.0, FEATURES[1:])
    )
    return moves.withColumns({"went_up": col("sign") > 0, "intercept": lit(1.0)}).drop(
        "sign"
    )


def up_probability(weights: np.ndarray) -> Column:
    margin = sum(
        col(name) * float(weight)
        for name, weight in zip(FEATURES, weights, strict=True)
    )
    return 1 / (1 + exp(-margin))


def fit(examples: DataFrame, l2_penalty: float = 1.0) -> np.ndarray:
    """Fit weights that minimize the total log loss plus ``l2_penalty / 2`` times their squared L2 norm.

    The intercept is also regularized, which MLlib does not support. Identical examples are
    pre-aggregated into counts, and each Newton iteration is one aggregation over those counts.
    """
    counts = materialize(
        examples.groupBy(*FEATURES).agg(
            count("*").alias("n"), count_if("went_up").alias("ups")
        )
    )
    n = col("n")
    prob = col("chance")
    num_features = len(FEATURES)
    gradient_cols = [F.sum((n * prob - col("ups")) * col(name)) for name in FEATURES]
    hessian_cols = [
        F.sum(n * prob * (1 - prob) * col(a) * col(b))
        for a in FEATURES
        for b in FEATURES
    ]

    weights = np.zeros(num_features)
    for _ in range(MAX_ITERATIONS):
        row = (
            counts.withColumn("chance", up_probability(weights))
            .agg(*gradient_cols, *hessian_cols)
            .first()
        )
        sums = np.array([value or 0.0 for value in row])
        hessian = sums[num_features:].reshape(
            num_features, num_features
        ) + l2_penalty * np.eye(num_features)
        step = np.linalg.solve(hessian, sums[:num_features] + l2_penalty * weights)
        weights -= step
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return weights
    raise ArithmeticError(
        f"the logistic model did not converge in {MAX_ITERATIONS} steps"
    )


def save(spark: SparkSession, weights: np.ndarray, path: str) -> None:
    """Write the weights as a single-row Parquet table with one column per feature."""
    schema = ", ".join(f"{name} DOUBLE" for name in FEATURES)
    literal_table(spark, [tuple(weights)], schema).write.parquet(path)


def load(spark: SparkSession, path: str) -> np.ndarray:
    return np.array(spark.read.parquet(path).select(*FEATURES).first())


def train_and_score(ticks: DataFrame, output_dir: str) -> DataFrame:
    """Train on all but the latest day, save the ``model``, and score the held-out day with the reloaded model."""
    spark = ticks.sparkSession
    model_path = f"{output_dir}/model"
    train, test = split_train_test_by_day(build_examples(ticks))
    save(spark, fit(train), model_path)
    prob = up_probability(load(spark, model_path)).alias("up_probability")
    return test.select("symbol", slot_end("slot").alias("window_end"), "went_up", prob)
