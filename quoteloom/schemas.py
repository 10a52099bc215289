"""DDL schemas for the input tables."""

TICKS = "seq BIGINT, symbol STRING, price DOUBLE, trade_time TIMESTAMP, ingest_time TIMESTAMP"

QUOTE_RESPONSES = (
    "poll_id BIGINT, producer_id BIGINT, symbol STRING, topic STRING, "
    "polled_at TIMESTAMP, finished_at TIMESTAMP, response STRING"
)

TOPIC_MESSAGES = "msg_offset BIGINT, partition_id INT, topic STRING, ingest_time TIMESTAMP, msg_key BINARY, payload BINARY"

STORED_PRICES = "stock_symbol STRING, trade_time TIMESTAMP, trade_price FLOAT"

RELAY_ROUTES = "relay_id BIGINT, topic STRING, channel STRING, started_at TIMESTAMP"

CHANNEL_MESSAGES = "seq BIGINT, channel STRING, message STRING, ingest_time TIMESTAMP"

SUBSCRIBERS = "subscriber_id BIGINT, channel STRING, connected_at TIMESTAMP, disconnected_at TIMESTAMP"

WATCH_EVENTS = "seq BIGINT, subscriber_id BIGINT, symbol STRING, watch_action STRING, event_time TIMESTAMP"

TABLE_SCHEMAS = {
    "ticks": TICKS,
    "quote_responses": QUOTE_RESPONSES,
    "quote_topic": TOPIC_MESSAGES,
    "stored_prices": STORED_PRICES,
    "summary_topic": TOPIC_MESSAGES,
    "relay_routes": RELAY_ROUTES,
    "channel_messages": CHANNEL_MESSAGES,
    "subscribers": SUBSCRIBERS,
    "watch_events": WATCH_EVENTS,
}
