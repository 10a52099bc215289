"""Walk-forward backtesting of moving-average crossover rules, without look-ahead bias.

A rule is long a symbol from one minute close to the next if its fast moving average is above its
slow one at the earlier close. Growth is stored as a log return so it can be summed across days.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from quoteloom.analytics.bars import minute_closes
from quoteloom.analytics.market import plausible_return
from quoteloom.analytics.trends import CROSSOVER_TOLERANCE
from quoteloom.functions.times import DAY, time_slot, utc_date
from quoteloom.operators.frames import with_moving_moments
from quoteloom.operators.scan import position, scan
from quoteloom.sources.scratch import materialize
from quoteloom.sources.tables import save_table

SYMBOL_DAY_KEY = ("stock_symbol", "trade_date")
RULE_COLUMNS = ("fast_length", "slow_length")

# Rules whose cumulative growth is within this relative tolerance are treated as tied.
TIE_TOLERANCE = 1e-9


def backtest(
    stored_prices: DataFrame,
    output_dir: str,
    fast_lengths: Sequence[int] = (3, 5, 10),
    slow_lengths: Sequence[int] = (20, 40, 80),
    cost: float = 0.0005,
) -> DataFrame:
    """Trade each day using the best rule over all prior days, and compare the result with buy-and-hold.

    ``cost`` is the proportional cost per trade. Every rule's daily growth is saved as ``rule_growth``.
    """
    rules = list(product(fast_lengths, slow_lengths))
    return select_walk_forward_rules(
        save_table(rule_growth(stored_prices, rules, cost), f"{output_dir}/rule_growth")
    )


def rule_growth(
    stored_prices: DataFrame, rules: Sequence[tuple[int, int]], cost: float
) -> DataFrame:
    """Compute ``trade_count``, ``log_growth`` and buy-and-hold log growth per symbol, date and rule."""
    minute = col("minute_start")
    closes = scan(
        materialize(minute_closes(stored_prices)),
        ["stock_symbol"],
        [minute],
        time_slot(minute, DAY),
        n=position(),
    )
    window_lengths = {f"last{length}": length for rule in rules for length in rule}
    signal_cols = [
        (col("n") >= max(fast, slow))
        & (
            col(f"last{fast}.mean")
            > (1 + CROSSOVER_TOLERANCE) * col(f"last{slow}.mean")
        )
        for fast, slow in rules
    ]
    moving_stats = with_moving_moments(
        closes, ["stock_symbol"], "n", "price", **window_lengths
    )
    signals = materialize(
        moving_stats.select(
            "stock_symbol", "n", minute, "price", array(*signal_cols).alias("signals")
        )
    )

    def lag_signals(lag: int) -> DataFrame:
        lagged_close = struct("price", "signals").alias(f"back{lag}")
        return signals.select("stock_symbol", (col("n") + lag).alias("n"), lagged_close)

    with_lags = signals.join(lag_signals(1), ["stock_symbol", "n"], "left").join(
        lag_signals(2), ["stock_symbol", "n"], "left"
    )
    rule_array = array(
        *[
            struct(lit(fast).alias(RULE_COLUMNS[0]), lit(slow).alias(RULE_COLUMNS[1]))
            for fast, slow in rules
        ]
    )
    with_lags = with_lags.select(
        "*",
        utc_date(minute).alias("trade_date"),
        posexplode(rule_array).alias("index", "rule"),
    )
    is_long, was_long = (
        coalesce(get(f"back{lag}.signals", "index"), lit(False)) for lag in (1, 2)
    )
    log_return = coalesce(plausible_return(col("price"), col("back1.price")), lit(0.0))
    trade_count = count_if(is_long != was_long)
    return with_lags.groupBy(
        *SYMBOL_DAY_KEY, *[f"rule.{name}" for name in RULE_COLUMNS]
    ).agg(
        trade_count.alias("trade_count"),
        (
            F.sum(when(is_long, log_return).otherwise(0.0))
            + trade_count * math.log1p(-cost)
        ).alias("log_growth"),
        F.sum(log_return).alias("hold_log_growth"),
    )


def select_walk_forward_rules(daily_growth: DataFrame) -> DataFrame:
    """Select the rule with the highest prior cumulative growth for each symbol and date.

    Each symbol's first date is omitted. Ties go to the shortest fast window, then the shortest slow one.
    """
    # The input has only one row per symbol, date and rule, so the window partitions stay small.
    prior_days = (
        Window.partitionBy("stock_symbol", *RULE_COLUMNS)
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative = daily_growth.repartition("stock_symbol").withColumn(
        "so_far", F.sum("log_growth").over(prior_days)
    )
    candidates = cumulative.withColumn(
        "best", F.max("so_far").over(Window.partitionBy(*SYMBOL_DAY_KEY))
    )
    outcome = struct(
        *RULE_COLUMNS,
        "trade_count",
        exp("log_growth").alias("strategy_growth"),
        exp("hold_log_growth").alias("hold_growth"),
    )
    is_best = col("so_far") >= col("best") - TIE_TOLERANCE
    selected = (
        candidates.filter(is_best)
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(F.min(outcome).alias("chosen"))
    )
    return selected.select(*SYMBOL_DAY_KEY, "chosen.*")
