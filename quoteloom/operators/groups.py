"""Top-N selection per group, and detection of hot keys that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from quoteloom.functions.columns import ColumnOrName
from quoteloom.sources.scratch import materialize

# Maximum number of rows that an operator collects into a single value or in-memory array.
GROUP_LIMIT = 250_000

NUM_SALT_BUCKETS = 64


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys with more than ``max_rows`` rows, or None if there are none."""
    hot_keys = materialize(
        df.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys)
    )
    return None if hot_keys.isEmpty() else hot_keys


def top_n(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
    salt: ColumnOrName,
) -> DataFrame:
    """Return the top ``n`` rows per key according to ``order_by``, with their 1-based rank in ``rank_col``.

    Spark applies a per-key limit before the shuffle. The remaining rows are first ranked in buckets
    hashed on ``salt``, so the task that computes a key's final ranks sees at most ``n * NUM_SALT_BUCKETS`` of its rows.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: ColumnOrName
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    return rank_and_limit(
        rank_and_limit(df, *keys, pmod(F.hash(salt), lit(NUM_SALT_BUCKETS))), *keys
    )
