"""Repair formatting errors in raw quote messages. Values are never trimmed or guessed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    json_array_length,
    lit,
    regexp_extract,
    replace,
    size,
    to_json,
    to_variant_object,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)

from quoteloom.functions.columns import with_columns_once
from quoteloom.functions.quotes import PRICE_FIELD, TIME_FIELD, utf8_text
from quoteloom.functions.times import format_wire_time

# A price with thousands separators, like -1,234.50.
GROUPED_PRICE_PATTERN = r"\A-?\d{1,3}(,\d{3})+(\.\d+)?\z"

# A zero-padded timestamp with optional fractional seconds and an optional time zone.
LOOSE_TIME_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-]\d\d:\d\d|)\z"
)


def with_repaired_payloads(messages: DataFrame, output_col: str) -> DataFrame:
    """Add the repaired ``payload`` as ``output_col``. Only strict UTF-8 JSON is repaired.

    A top-level object is wrapped in an array. In the first quote, thousands separators are removed
    from the price, and a timestamp with a space separator, fractional seconds, an offset or no
    time zone is normalized to whole seconds in UTC.
    """
    text = utf8_text("payload")
    document = col("_document")
    array_text = concat(lit("["), text, lit("]"))
    is_object = text.rlike(r"\A\s*\{") & (json_array_length(array_text) == 1)
    wrapped = with_columns_once(
        messages, _text=when(is_object, array_text).otherwise(text)
    )
    parsed = wrapped.withColumn("_document", try_parse_json("_text"))
    price, time = (
        try_variant_get(document, f"$[0].{field}", "string")
        for field in (PRICE_FIELD, TIME_FIELD)
    )
    normalized = parsed.withColumns(
        {"_price": _strip_thousands_separators(price), "_time": _normalize_to_utc(time)}
    )

    def repair_field(field: Column, value: Column) -> Column:
        replacement = when(field == PRICE_FIELD, col("_price")).when(
            field == TIME_FIELD, col("_time")
        )
        return coalesce(replacement.cast("variant"), value)

    quotes = try_variant_get(document, "$", "array<variant>")
    fields = try_variant_get(document, "$[0]", "map<string,variant>")
    first_quote = to_variant_object(transform_values(fields, repair_field))
    rewritten_json = to_json(
        concat(array(first_quote), F.slice(quotes, 2, size(quotes)))
    )
    repaired_text = when(
        coalesce("_price", "_time").isNotNull(), rewritten_json
    ).otherwise(col("_text"))
    payload = coalesce(repaired_text.cast("binary"), "payload")
    return with_columns_once(normalized, **{output_col: payload}).select(
        *messages.columns, output_col
    )


def _strip_thousands_separators(price: Column) -> Column:
    return when(price.rlike(GROUPED_PRICE_PATTERN), replace(price, lit(",")))


def _normalize_to_utc(time: Column) -> Column:
    local_time, zone = (
        regexp_extract(time, LOOSE_TIME_PATTERN, group) for group in (1, 2)
    )
    zoned_time = concat(local_time, when(zone == "", "Z").otherwise(zone))
    return format_wire_time(when(local_time != "", zoned_time).try_cast("timestamp"))
