"""Moving averages, Bollinger bands and crossovers over each symbol's full history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sqrt, when

from quoteloom.analytics.bars import minute_closes
from quoteloom.analytics.summaries import window_averages
from quoteloom.functions.times import DAY, time_slot
from quoteloom.operators.frames import with_exponential_averages, with_moving_moments
from quoteloom.operators.scan import position, previous, scan
from quoteloom.sources.scratch import materialize

# Relative tolerance within which two averages are treated as equal.
CROSSOVER_TOLERANCE = 1e-9


def moving_average_bands(
    ticks: DataFrame, frame_size: int = 100, num_stddevs: float = 2.0
) -> DataFrame:
    """Return window averages with their moving average and Bollinger bands over ``frame_size`` rows."""
    numbered = _numbered(window_averages(ticks), "symbol", "window_end")
    mean = col("frame.mean")
    band_offset = num_stddevs * sqrt("frame.variance")
    return with_moving_moments(
        numbered, ["symbol"], "number", "average", frame=frame_size
    ).select(
        "symbol",
        "window_end",
        "average",
        col("frame.count").cast("int").alias("frame_size"),
        mean.alias("moving_average"),
        (mean + band_offset).alias("upper_band"),
        (mean - band_offset).alias("lower_band"),
    )


def exponential_average(
    ticks: DataFrame, fast_span: int = 12, slow_span: int = 26
) -> DataFrame:
    """Return window averages with fast and slow exponential moving averages. Empty windows cause no decay."""
    smoothed = with_exponential_averages(
        materialize(_numbered(window_averages(ticks), "symbol", "window_end")),
        ["symbol"],
        "number",
        "average",
        fast_average=2 / (fast_span + 1),
        slow_average=2 / (slow_span + 1),
    )
    return smoothed.select(
        "symbol", "window_end", "average", "fast_average", "slow_average"
    )


def moving_average_crossovers(
    stored_prices: DataFrame, fast: int = 5, slow: int = 20
) -> DataFrame:
    """Return the minutes at which the moving averages of the last ``fast`` and ``slow`` closes cross."""
    numbered = _numbered(minute_closes(stored_prices), "stock_symbol", "minute_start")
    averages = with_moving_moments(
        numbered, ["stock_symbol"], "number", "price", fast=fast, slow=slow
    ).withColumns({"fast_average": col("fast.mean"), "slow_average": col("slow.mean")})
    spread = col("fast_average") - col("slow_average")
    tolerance = CROSSOVER_TOLERANCE * col("slow_average")
    direction = when(spread > tolerance, "up").when(-spread > tolerance, "down")
    signals = averages.filter((col("number") >= slow) & direction.isNotNull()).select(
        "stock_symbol",
        "minute_start",
        direction.alias("direction"),
        "fast_average",
        "slow_average",
    )
    lagged = scan(
        materialize(signals),
        ["stock_symbol"],
        order=["minute_start"],
        block=time_slot("minute_start", DAY),
        before=previous("direction"),
    )
    return lagged.filter(col("direction") != col("before")).drop("before")


def _numbered(series: DataFrame, symbol_col: str, time_col: str) -> DataFrame:
    return scan(
        materialize(series),
        [symbol_col],
        [time_col],
        time_slot(time_col, DAY),
        number=position(),
    )
