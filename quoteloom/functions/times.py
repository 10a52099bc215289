"""UTC timestamp arithmetic, parsing and formatting, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from quoteloom.functions.columns import ColumnOrName, as_column, floor_div

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Default duration of a summary window.
WINDOW_SECONDS = 5

# Far-future sentinel in epoch microseconds, with headroom to avoid arithmetic overflow.
END_OF_TIME = 2**62

# Wire timestamp format: a four-digit year, other fields of one or two digits, no fractional seconds or offset.
WIRE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?Z\z"


def time_slot(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the epoch-aligned period of length ``seconds`` containing ``timestamp``."""
    return floor_div(unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def slot_end(slot: ColumnOrName, seconds: int = WINDOW_SECONDS) -> Column:
    """Return the exclusive end of a period indexed by :func:`time_slot`."""
    return timestamp_seconds((as_column(slot) + 1) * seconds)


def period_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the start of the epoch-aligned period containing ``timestamp``."""
    return timestamp_seconds(time_slot(timestamp, seconds) * seconds)


def window_end(timestamp: ColumnOrName, seconds: int = WINDOW_SECONDS) -> Column:
    """Return the exclusive end of the epoch-aligned window containing ``timestamp``."""
    return slot_end(time_slot(timestamp, seconds), seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def parse_wire_time(text: ColumnOrName) -> Column:
    """Parse a timestamp like ``2024-03-05T14:30:07Z``, returning null if the format or value is invalid."""
    text = as_column(text)
    return when(text.rlike(WIRE_TIME_PATTERN), text.try_cast("timestamp"))


def format_wire_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp like ``2024-03-05T14:30:07Z``, truncated to the second."""
    return concat(replace(_format_utc(timestamp), lit(" "), lit("T")), lit("Z"))


def time_label(timestamp: ColumnOrName) -> Column:
    """Format the time of day as a chart axis label, like ``09:30:05``."""
    return substring(_format_utc(timestamp), -8, 8)


def _format_utc(timestamp: ColumnOrName) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")
