"""Exact quantiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from quoteloom.operators.joins import lookup_join
from quoteloom.operators.scan import running_sum, scan


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value: str, block: Column, **percentiles: int
) -> DataFrame:
    """Return one row per key with the value at ascending rank ``ceil(p * n / 100)`` for each percentile ``p``.

    ``block`` is an order-preserving bucketing of the value, such as its integer part.
    """
    counts = df.groupBy(*keys, value).agg(count("*").alias("_count"))
    group_sizes = counts.groupBy(*keys).agg(F.sum("_count").alias("_size"))
    ranked = lookup_join(
        scan(counts, keys, [value], block, _rank=running_sum("_count")),
        group_sizes,
        keys,
    )
    conditions = {
        name: col("_rank") * 100 >= col("_size") * percentile
        for name, percentile in percentiles.items()
    }
    return ranked.groupBy(*keys).agg(
        *[
            F.min(when(cond, col(value))).alias(name)
            for name, cond in conditions.items()
        ]
    )
