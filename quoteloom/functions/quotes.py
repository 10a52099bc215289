"""Encode and decode raw quote messages. Each is a UTF-8 JSON array, and only its first quote is used."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    struct,
    to_json,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)

from quoteloom.functions.columns import (
    ColumnOrName,
    as_column,
    is_finite,
    with_columns_once,
)
from quoteloom.functions.times import format_wire_time, parse_wire_time

# The quote service's field names for the symbol, last trade price and last trade time.
SYMBOL_FIELD = "StockSymbol"
PRICE_FIELD = "LastTradePrice"
TIME_FIELD = "LastTradeDateTime"

# Rejection reasons, in validation order.
REJECT_REASONS = (
    "bad_encoding",
    "bad_json",
    "no_quote",
    "bad_symbol",
    "bad_price",
    "bad_time",
)

# A decimal number. Spark's cast alone would also accept suffixes and hexadecimal, like 12d and 0x1p3.
DECIMAL_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"


def poll_failed() -> Column:
    """Return whether a poll's ``response`` is null or empty and so cannot be published."""
    return col("response").isNull() | (col("response") == "")


def utf8_text(payload: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(as_column(payload).cast("string"))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string to the nearest double, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def decode_quotes(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Add ``symbol``, ``price``, ``trade_time`` and ``reason`` to every message.

    ``reason`` is null for a valid quote and otherwise the first of ``REJECT_REASONS`` that applies.
    Each payload is parsed once, as strict JSON. Supports batch and streaming DataFrames.
    """
    text = col("_text")
    document = col("_document")
    fields = {"_symbol": SYMBOL_FIELD, "_price": PRICE_FIELD, "_time": TIME_FIELD}
    parsed = (
        messages.withColumn("_text", utf8_text(payload))
        .withColumn("_document", try_parse_json(text))
        .withColumns(
            {
                name: try_variant_get(document, f"$[0].{field}", "string")
                for name, field in fields.items()
            }
        )
        .withColumns(
            {"_price": parse_decimal("_price"), "_time": parse_wire_time("_time")}
        )
    )
    symbol, price, time = map(col, fields)
    # The earlier checks are expensive and can only fail when the symbol is missing, so run them only then.
    missing_symbol_reason = (
        when(text.isNull() & col(payload).isNotNull(), "bad_encoding")
        .when(document.isNull() | ~text.rlike(r"\A\s*\["), "bad_json")
        .when(try_variant_get(document, "$[0]", "variant").isNull(), "no_quote")
        .otherwise("bad_symbol")
    )
    reason = (
        when(symbol.isNull() | (symbol == ""), missing_symbol_reason)
        .when(price.isNull() | ~is_finite(price), "bad_price")
        .when(time.isNull(), "bad_time")
    )
    decoded = with_columns_once(
        parsed, symbol=symbol, price=price, trade_time=time, reason=reason
    )
    return decoded.drop("_text", "_document", *fields)


def drop_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Keep the raw payload only for rejected messages, to reduce storage and shuffle size."""
    return decoded.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )


def accepted_quotes(decoded: DataFrame) -> DataFrame:
    """Return the valid quotes from decoded messages."""
    return decoded.filter(col("reason").isNull()).drop("reason", "msg_key", "payload")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return rejected messages with their original columns and rejection reason."""
    return decoded.filter(col("reason").isNotNull()).drop(
        "symbol", "price", "trade_time"
    )


def encode_quote(
    symbol: ColumnOrName, price: ColumnOrName, trade_time: ColumnOrName
) -> Column:
    """Serialize a quote as a raw message payload."""
    quote = struct(
        as_column(symbol).alias(SYMBOL_FIELD),
        as_column(price).cast("string").alias(PRICE_FIELD),
        format_wire_time(trade_time).alias(TIME_FIELD),
    )
    return to_json(array(quote), {"ignoreNullFields": "false"}).cast("binary")
