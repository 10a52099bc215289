"""Topic diagnostics: payload profiling, offset audits and message lateness."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    greatest,
    inline,
    length,
    lit,
    pmod,
    posexplode_outer,
    schema_of_variant,
    sha2,
    shiftleft,
    struct,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    unhex,
)

from quoteloom.functions.columns import floor_div
from quoteloom.functions.quotes import (
    REJECT_REASONS,
    accepted_quotes,
    decode_quotes,
    utf8_text,
)
from quoteloom.functions.ranges import covering_ranges, in_any_range
from quoteloom.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_start,
    utc_date,
)
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.scan import RunningAggregate, max_before, position, scan
from quoteloom.sources.scratch import materialize
from quoteloom.sources.topics import PARTITION

# Offsets are unique within a partition, so a block of offsets contains at most this many messages.
BLOCK_OFFSETS = 16_384

# Number of offsets initially decoded to find the first valid quote; also the growth factor per iteration.
INITIAL_SCAN_OFFSETS = 32

ALLOWED_LATENESS_SECONDS = (0, 1, 5, 10, 60, 600)

# Maps schema_of_variant prefixes to JSON types. Any other prefix is a number.
JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def replay(messages: DataFrame) -> DataFrame:
    """Return one topic's messages as text, numbered in offset order within each partition."""
    return _scan_in_offset_order(messages, read_no=position()).select(
        "partition_id",
        "msg_offset",
        "read_no",
        "ingest_time",
        length("payload").alias("payload_bytes"),
        utf8_text("payload").alias("payload_text"),
    )


def with_lateness(messages: DataFrame) -> DataFrame:
    """Add ``late_micros``: how far a message lags the maximum ingest time at earlier offsets in its partition."""
    with_running_max = _scan_in_offset_order(messages, latest=max_before("ingest_time"))
    lateness = greatest(micros_between("ingest_time", "latest"), lit(0))
    return with_running_max.withColumn("late_micros", lateness).drop("latest")


def is_later_than(seconds: int) -> Column:
    """Return a predicate matching rows of :func:`with_lateness` that are more than ``seconds`` late."""
    return col("late_micros") > seconds * MICROS_PER_SECOND


def late_message_report(
    messages: DataFrame, allowed_seconds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the messages a watermark would drop, per topic and allowed lateness."""
    late_counts = [
        struct(
            lit(seconds).alias("allowed_seconds"),
            count_if(is_later_than(seconds)).alias("late_count"),
        )
        for seconds in allowed_seconds
    ]
    by_topic = with_lateness(messages).groupBy("topic")
    counts = by_topic.agg(
        count("*").alias("message_count"), array(*late_counts).alias("losses")
    )
    return counts.select("*", inline("losses")).select(
        "topic",
        "allowed_seconds",
        "message_count",
        "late_count",
        (col("late_count") / col("message_count")).alias("late_share"),
    )


def offset_audit(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing offsets and duplicate messages per source table and topic partition."""
    tagged = [
        messages.withColumn("source_table", lit(name))
        for name, messages in sources.items()
    ]
    messages = reduce(DataFrame.unionByName, tagged)
    partition_cols = ["source_table", *PARTITION]

    # Deduplicate on a payload hash instead of the raw bytes. The first copy in the lowest partition is the original.
    original_counts = (
        messages.groupBy(
            "source_table", "topic", "ingest_time", unhex(sha2("payload", 256))
        )
        .agg(F.min("partition_id").alias("partition_id"))
        .groupBy(partition_cols)
        .agg(count("*").alias("original_count"))
    )
    message_count = col("message_count")
    first_offset = col("first_offset")
    last_offset = col("last_offset")
    return (
        _count_offset_runs(messages, partition_cols)
        .join(original_counts, partition_cols, "left")
        .select(
            *partition_cols,
            message_count,
            first_offset,
            last_offset,
            (last_offset - first_offset - message_count + 1).alias("missing_offsets"),
            (col("run_count") - 1).alias("hole_count"),
            (message_count - coalesce("original_count", lit(0))).alias("resent_count"),
        )
    )


def payload_field_profile(messages: DataFrame) -> DataFrame:
    """Count the fields of each message's first quote by date, field name and JSON type."""
    quote = try_variant_get(
        try_parse_json(utf8_text("payload")), "$[0]", "MAP<STRING, VARIANT>"
    )
    quotes = messages.select(
        utc_date("ingest_time").alias("ingest_date"),
        explode(array(quote)).alias("quote"),
    )
    fields = quotes.filter(col("quote").isNotNull()).select(
        "ingest_date", posexplode_outer("quote").alias("index", "field_name", "value")
    )
    type_map = create_map(
        *[lit(text) for entry in JSON_TYPES.items() for text in entry]
    )
    variant_type = substring_index(schema_of_variant("value"), "<", 1)
    json_type = coalesce(try_element_at(type_map, variant_type), lit("number")).alias(
        "json_type"
    )
    # Count each message once: at its first field, or at the null row emitted for an empty object.
    first_field_count = count_if(coalesce("index", lit(0)) == 0).alias("leads")
    counts = materialize(
        fields.groupBy("ingest_date", "field_name", json_type).agg(
            count("*").alias("message_count"), first_field_count
        )
    )
    daily_totals = counts.groupBy("ingest_date").agg(F.sum("leads").alias("day_total"))
    profile = lookup_join(
        counts.filter(col("field_name").isNotNull()), daily_totals, ["ingest_date"]
    )
    return profile.withColumn(
        "message_share", col("message_count") / col("day_total")
    ).drop("leads", "day_total")


def feed_quality_report(messages: DataFrame) -> DataFrame:
    """Count valid quotes and rejected messages by reason, per topic and hour."""
    reason = col("reason")
    by_topic_hour = decode_quotes(messages).groupBy(
        "topic", period_start("ingest_time", HOUR).alias("hour_start")
    )
    return by_topic_hour.agg(
        count("*").alias("message_count"),
        count_if(reason.isNull()).alias("valid_count"),
        *[count_if(reason == name).alias(name) for name in REJECT_REASONS],
        (count(reason) / count("*")).alias("reject_share"),
    )


def first_quotes(messages: DataFrame) -> DataFrame:
    """Return the earliest valid quote retained in each partition, which is where a new consumer starts.

    Each partition is decoded from the start in growing offset ranges, stopping once a valid quote is found.
    """
    offset = col("msg_offset")
    low = col("low")
    high = col("high")
    first_quote = F.min(
        struct(offset, "ingest_time", "symbol", "price", "trade_time")
    ).alias("first")
    pending = materialize(
        messages.groupBy(*PARTITION).agg(
            F.min(offset).alias("low"), F.max(offset).alias("high")
        )
    )
    results, width = [], INITIAL_SCAN_OFFSETS
    while (start_offsets := pending.select(low).distinct().collect()) or not results:
        ranges = covering_ranges(
            (start, start + width - 1) for (start,) in start_offsets
        )
        prefiltered = messages.filter(in_any_range(ranges, offset.between))
        batch = prefiltered.join(pending, list(PARTITION)).filter(
            offset.between(low, low + width - 1)
        )
        results.append(
            materialize(
                accepted_quotes(decode_quotes(batch))
                .groupBy(*PARTITION)
                .agg(first_quote)
            )
        )
        remaining = pending.join(results[-1], list(PARTITION), "left_anti")
        pending, width = (
            remaining.withColumn("low", low + width).filter(low <= high),
            width * INITIAL_SCAN_OFFSETS,
        )
    return reduce(DataFrame.union, results).select(*PARTITION, "first.*")


def relay_coverage(messages: DataFrame, routes: DataFrame) -> DataFrame:
    """Count the messages per summary topic that reached no channel because no relay had started yet.

    ``repeated_routes`` counts the relays that duplicate another relay's topic and channel.
    """
    relay_stats = routes.groupBy("topic").agg(
        count("*").alias("relay_count"),
        (count("*") - count_distinct("channel")).alias("repeated_routes"),
        F.min("started_at").alias("relayed_since"),
    )
    is_missed = coalesce(col("ingest_time") < col("relayed_since"), lit(True))
    by_topic = lookup_join(messages, relay_stats, ["topic"], "left").groupBy(
        *relay_stats.columns
    )
    counts = by_topic.agg(
        count("*").alias("message_count"), count_if(is_missed).alias("missed_count")
    )
    return counts.fillna({"relay_count": 0, "repeated_routes": 0})


def _scan_in_offset_order(
    messages: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    return scan(
        messages,
        PARTITION,
        ["msg_offset"],
        floor_div("msg_offset", BLOCK_OFFSETS),
        **aggregates,
    )


def _count_offset_runs(messages: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Return each partition's offset count, first and last offsets, and number of contiguous runs.

    Offsets are packed into 64-bit bitmaps before the shuffle. A run starts at each set bit whose
    preceding bit is unset, unless it continues a run from the previous bitmap.
    """
    offset, bits = col("msg_offset"), col("bits")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(offset, lit(64)).cast("int")
    )
    bitmaps = messages.groupBy(
        *partition_cols, floor_div(offset, 64).alias("word")
    ).agg(
        bit_or(bit_mask).alias("bits"),
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
    )
    lagged = scan(
        bitmaps,
        partition_cols,
        ["first"],
        floor_div("first", BLOCK_OFFSETS),
        before=max_before("last"),
    )
    run_starts = bit_count(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1))))
    return lagged.groupBy(partition_cols).agg(
        F.sum(bit_count(bits)).alias("message_count"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.sum(run_starts) - count_if(col("first") == col("before") + 1)).alias(
            "run_count"
        ),
    )
