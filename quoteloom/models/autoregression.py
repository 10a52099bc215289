"""Per-symbol AR(2) model of five-second returns, fitted with ridge regression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from quoteloom.analytics.market import LEAST_RETURNS, window_returns
from quoteloom.functions.times import slot_end
from quoteloom.models.holdout import split_train_test_by_day
from quoteloom.sources.scratch import materialize
from quoteloom.sources.tables import save_table

BASIS_POINTS = 10_000


def build_examples(ticks: DataFrame) -> DataFrame:
    """Build ``actual``, ``lag1`` and ``lag2`` in basis points for each return that has both lags."""
    aliases = {"log_return": "actual", "lag1": "lag1", "lag2": "lag2"}
    scaled_cols = [
        (col(source) * BASIS_POINTS).alias(alias) for source, alias in aliases.items()
    ]
    return window_returns(ticks, lags=2).select("symbol", "slot", *scaled_cols).dropna()


def fit(examples: DataFrame, l2_penalty: float = 1.0) -> DataFrame:
    """Fit two weights per symbol by solving the normal equations, which need only five sums per symbol."""
    actual = col("actual")
    lag1 = col("lag1")
    lag2 = col("lag2")
    xx1 = F.sum(lag1 * lag1) + l2_penalty
    xx2 = F.sum(lag2 * lag2) + l2_penalty
    cross_term = F.sum(lag1 * lag2)
    xy1 = F.sum(lag1 * actual)
    xy2 = F.sum(lag2 * actual)
    determinant = xx1 * xx2 - cross_term * cross_term
    weights = examples.groupBy("symbol").agg(
        count("*").alias("train_count"),
        ((xy1 * xx2 - xy2 * cross_term) / determinant).alias("weight1"),
        ((xy2 * xx1 - xy1 * cross_term) / determinant).alias("weight2"),
    )
    return weights.filter(col("train_count") >= LEAST_RETURNS)


def predict(examples: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the ``forecast`` and ``actual`` returns for symbols that have fitted weights."""
    forecast = col("weight1") * col("lag1") + col("weight2") * col("lag2")
    return examples.join(weights, "symbol").select(
        "symbol",
        slot_end("slot").alias("window_end"),
        "actual",
        forecast.alias("forecast"),
    )


def train_and_evaluate(ticks: DataFrame, output_dir: str) -> DataFrame:
    """Save ``weights`` and the latest day's ``forecasts``, and compare their RMSE with a zero-forecast baseline."""
    train, test = split_train_test_by_day(materialize(build_examples(ticks)))
    weights = save_table(fit(train), f"{output_dir}/weights")
    forecasts = save_table(predict(test, weights), f"{output_dir}/forecasts")
    metrics = forecasts.groupBy("symbol").agg(
        count("*").alias("test_count"),
        sqrt(avg((col("actual") - col("forecast")) ** 2)).alias("test_error"),
        sqrt(avg(col("actual") ** 2)).alias("baseline_error"),
    )
    report = weights.join(metrics, "symbol", "left").fillna({"test_count": 0})
    return report.select(
        "symbol",
        "train_count",
        "test_count",
        "weight1",
        "weight2",
        "test_error",
        "baseline_error",
    )
