"""DuckDB subqueries shared by the SQL versions of the queries."""

VALID_TICKS = "(SELECT * FROM ticks WHERE symbol <> '' AND isfinite(price) AND trade_time IS NOT NULL)"

DISTINCT_TICKS = f"(SELECT DISTINCT * FROM {VALID_TICKS})"

WINDOW_END = "time_bucket(INTERVAL 5 SECOND, ingest_time) + INTERVAL 5 SECOND"

WIRE_TIME_FORMAT = "'%Y-%m-%dT%H:%M:%SZ'"

WINDOW_AVERAGES = f"""(
    SELECT symbol, {WINDOW_END} AS window_end, count(*) AS tick_count, avg(price) AS average
    FROM {VALID_TICKS} GROUP BY ALL
)"""

WINDOW_RETURNS = f"""(
    WITH closes AS (
        SELECT symbol, {WINDOW_END} AS window_end, arg_max(price, (ingest_time, seq)) AS price
        FROM {VALID_TICKS} WHERE price > 0 GROUP BY ALL
    )
    SELECT later.symbol, later.window_end, ln(later.price / earlier.price) AS r
    FROM closes later JOIN closes earlier
        ON later.symbol = earlier.symbol AND later.window_end = earlier.window_end + INTERVAL 5 SECOND
    WHERE later.price <= 2 * earlier.price AND earlier.price <= 2 * later.price
)"""

POSITIVE_PRICES = """(
    SELECT stock_symbol, trade_time, trade_time::DATE AS trade_date, trade_price::DOUBLE AS price
    FROM stored_prices WHERE isfinite(trade_price) AND trade_price > 0
)"""

MINUTE_CLOSES = f"""(
    SELECT stock_symbol, trade_date, date_trunc('minute', trade_time) AS minute_start,
        arg_max(price, trade_time) AS price
    FROM {POSITIVE_PRICES} GROUP BY ALL
)"""


def strict_json(text: str) -> str:
    """Build SQL that nulls out non-strict JSON, since DuckDB accepts NaN, Infinity and trailing commas."""
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]')"
    )
    return (
        f"CASE WHEN json_valid({text}) AND NOT {has_nonstandard_syntax} THEN {text} END"
    )


def parse_wire_time(text: str) -> str:
    """Build SQL that parses ``text`` as a wire-format timestamp, yielding NULL if it is invalid."""
    is_well_formed = rf"regexp_full_match({text}, '\d{{4}}(-\d\d?){{2}}T\d\d?(:\d\d?){{2}}Z') AND {text} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN try_strptime({text}, {WIRE_TIME_FORMAT})::TIMESTAMPTZ END"


def decode_quote_messages(table_name: str) -> str:
    """Build a subquery that decodes ``payload``, adding the first quote's fields and the rejection ``reason``."""
    return rf"""(
        WITH texts AS (SELECT *, try(decode(payload)) AS text FROM {table_name}),
        documents AS (SELECT *, {strict_json("text")} AS document FROM texts),
        fields AS (
            SELECT *, json_extract_string(document, '$[0].StockSymbol') AS symbol,
                json_extract_string(document, '$[0].LastTradePrice') AS price_text,
                json_extract_string(document, '$[0].LastTradeDateTime') AS time_text
            FROM documents
        )
        SELECT *, try_cast(ltrim(trim(price_text), '+') AS DOUBLE) AS price, {parse_wire_time("time_text")} AS trade_time,
            CASE WHEN payload IS NOT NULL AND text IS NULL THEN 'bad_encoding'
                WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'bad_json'
                WHEN json_array_length(document) = 0 THEN 'no_quote'
                WHEN coalesce(symbol, '') = '' THEN 'bad_symbol'
                WHEN (regexp_full_match(price_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                    AND isfinite(price)) IS NOT TRUE THEN 'bad_price'
                WHEN trade_time IS NULL THEN 'bad_time' END AS reason
        FROM fields
    )"""


DECODED_MESSAGES = decode_quote_messages("quote_topic")

TOPIC_QUOTES = (
    f"(SELECT * FROM {DECODED_MESSAGES} WHERE topic = 'stock-price' AND reason IS NULL)"
)

LAST_WRITES = f"""(
    SELECT symbol AS stock_symbol, trade_time,
        arg_max(price, (ingest_time, partition_id, msg_offset))::FLOAT AS trade_price
    FROM {TOPIC_QUOTES} GROUP BY ALL
)"""

POINTS = f"""(
    WITH documents AS (SELECT *, {strict_json("message")} AS document FROM channel_messages)
    SELECT seq, channel, ingest_time, json_extract_string(document, '$.symbol') AS symbol,
        {parse_wire_time("json_extract_string(document, '$.last_sample_time')")} AS x,
        try_cast(json_extract_string(document, '$.average') AS DOUBLE) AS y
    FROM documents
    WHERE symbol <> '' AND x IS NOT NULL AND isfinite(y) AND json_type(document, '$.average') <> 'VARCHAR'
)"""

LATEST_POINTS = f"""(
    SELECT *, count(*) OVER (PARTITION BY channel, symbol) AS seen_count FROM {POINTS}
    QUALIFY row_number() OVER (PARTITION BY channel, symbol ORDER BY ingest_time DESC, seq DESC) <= 100
)"""

WATCHES = """(
    WITH changes AS (
        SELECT * FROM watch_events WHERE symbol IS NOT NULL AND watch_action IN ('add', 'remove')
        QUALIFY watch_action <> lag(watch_action, 1, 'remove')
            OVER (PARTITION BY subscriber_id, symbol ORDER BY event_time, seq)
    )
    SELECT seq AS add_seq, subscriber_id, symbol, event_time AS watched_since,
        lead(event_time) OVER (PARTITION BY subscriber_id, symbol ORDER BY event_time, seq) AS watched_until
    FROM changes QUALIFY watch_action = 'add'
)"""

OPEN_WATCHES = f"(SELECT * FROM {WATCHES} WHERE watched_until IS NULL)"
