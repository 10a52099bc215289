"""General-purpose column expression helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, inline, lit, pmod, reverse, struct

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer floor division, exact for all 64-bit values."""
    dividend = as_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def is_finite(number: ColumnOrName) -> Column:
    """Return whether a value is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(number) < float("inf")


def last_items(array: Column, count: int) -> Column:
    """Return the last ``count`` elements of an array, or the whole array if it is shorter."""
    return reverse(F.slice(reverse(array), 1, count))


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    During predicate pushdown, Catalyst inlines a projected expression into every pushed filter,
    including lambda bodies. Emitting the columns from a generator prevents this.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(F.array(struct(*fields))))
