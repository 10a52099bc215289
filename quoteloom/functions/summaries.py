"""Encode and decode summary messages. Each is a JSON object with one average price, used as a chart point."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    struct,
    to_json,
)

from quoteloom.functions.columns import (
    ColumnOrName,
    as_column,
    is_finite,
    with_columns_once,
)
from quoteloom.functions.times import format_wire_time, parse_wire_time

# Summary message fields, in serialization order.
SUMMARY_PAYLOAD_SCHEMA = (
    "symbol STRING, last_trade_time STRING, last_sample_time STRING, average DOUBLE"
)

# Fields used by charts, plus the corrupt record column, which is set when a message only partially parses.
POINT_PAYLOAD_SCHEMA = (
    "symbol STRING, last_sample_time STRING, average DOUBLE, _fault STRING"
)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}


def encode_summary(
    symbol: ColumnOrName,
    trade_time: ColumnOrName,
    sample_time: ColumnOrName,
    average: ColumnOrName,
) -> Column:
    """Serialize a summary as a message payload."""
    summary = struct(
        as_column(symbol).alias("symbol"),
        format_wire_time(trade_time).alias("last_trade_time"),
        format_wire_time(sample_time).alias("last_sample_time"),
        as_column(average).alias("average"),
    )
    return to_json(summary, {"ignoreNullFields": "false"}).cast("binary")


def decode_summaries(messages: DataFrame) -> DataFrame:
    """Return the key and the four payload fields of each summary message."""
    summary = from_json(col("payload").cast("string"), SUMMARY_PAYLOAD_SCHEMA)
    return messages.select("msg_key", inline(array(summary)))


def decode_points(messages: DataFrame) -> DataFrame:
    """Add ``symbol``, ``x`` (the sample time), ``y`` (the average) and ``readable`` to channel messages.

    A message is readable if it is a strict JSON object with a symbol, a valid sample time and an
    average that is a finite JSON number. Supports batch and streaming DataFrames.
    """
    summary = col("_summary")
    parsed = messages.withColumn(
        "_summary", from_json("message", POINT_PAYLOAD_SCHEMA, STRICT_JSON_OPTIONS)
    )
    parsed = parsed.withColumn("_x", parse_wire_time(summary["last_sample_time"]))
    symbol = summary["symbol"]
    x = col("_x")
    y = summary["average"]
    is_readable = coalesce(
        summary["_fault"].isNull() & (symbol != "") & x.isNotNull() & is_finite(y),
        lit(False),
    )
    return with_columns_once(
        parsed, symbol=symbol, x=x, y=y, readable=is_readable
    ).drop("_summary", "_x")


def filter_readable_points(decoded: DataFrame) -> DataFrame:
    """Return the valid chart points from decoded channel messages."""
    return decoded.filter("readable").select(
        "seq", "channel", "ingest_time", "symbol", "x", "y"
    )


def extract_points(messages: DataFrame) -> DataFrame:
    """Decode channel messages and return the valid chart points."""
    return filter_readable_points(decode_points(messages))
