"""Input table schemas and the column groups shared across operators."""

SERIES_KEY = ("symbol", "interval_code")
CANDLE_KEY = (*SERIES_KEY, "open_time")

# The eleven candle fields, in the order the exchange returns them.
CANDLE_TYPES = {
    "open_time": "timestamp",
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "volume": "double",
    "close_time": "timestamp",
    "quote_volume": "double",
    "trades": "bigint",
    "taker_buy_base": "double",
    "taker_buy_quote": "double",
}
CANDLE_FIELDS = tuple(CANDLE_TYPES)
CANDLE_VALUE_FIELDS = CANDLE_FIELDS[1:]
PRICE_FIELDS = ("open_price", "high_price", "low_price", "close_price")
AMOUNT_FIELDS = (
    "volume",
    "quote_volume",
    "trades",
    "taker_buy_base",
    "taker_buy_quote",
)

RECORD_KEY = ("topic", "partition_no", "msg_offset")
APPEND_ORDER = ("appended_at", "partition_no", "msg_offset")

# Flag column that tells a sink the row retracts a previously emitted result.
RETRACTED = "retracted"

CANDLE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CANDLE_TYPES.items()
)
STREAM_CONFIG_SCHEMA = (
    "struct<symbol: string, interval_code: string, candle_limit: int>"
)

CANDLE_REVISIONS_SCHEMA = f"revision bigint, symbol string, interval_code string, {CANDLE_SCHEMA}, received_at timestamp"
TOPIC_RECORDS_SCHEMA = "topic string, partition_no int, msg_offset bigint, appended_at timestamp, msg_key binary, payload binary"
TRADE_TICKS_SCHEMA = (
    "trade_id bigint, symbol string, traded_at timestamp, price double, qty double, taker_buy boolean, "
    "received_at timestamp"
)
FEED_RESPONSES_SCHEMA = "poll_id bigint, symbol string, interval_code string, polled_at timestamp, http_status int, body string"
SUBSCRIPTIONS_SCHEMA = "subscription_id bigint, requested_at timestamp, symbol string, interval_code string, candle_limit int"
STREAM_COMMANDS_SCHEMA = f"command_id bigint, issued_at timestamp, stream_id string, command string, config {STREAM_CONFIG_SCHEMA}"
SUBSCRIBER_EVENTS_SCHEMA = "event_id bigint, happened_at timestamp, stream_id string, subscriber_id string, kind string"
API_REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp, client_id string, route string, stream_id string, "
    f"config {STREAM_CONFIG_SCHEMA}"
)
OUTBOUND_MESSAGES_SCHEMA = (
    "message_id bigint, sent_at timestamp, topic string, content_json string"
)
ANALYSIS_JOBS_SCHEMA = (
    "job_id bigint, submitted_at timestamp, job_name string, topic string, analysis_type string, "
    "window_size int"
)
LOG_ENTRIES_SCHEMA = (
    "log_id bigint, received_at timestamp, service string, log_level string, message string, "
    "client_time string, metadata_json string"
)

TABLE_SCHEMAS = {
    "candle_revisions": CANDLE_REVISIONS_SCHEMA,
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "trade_ticks": TRADE_TICKS_SCHEMA,
    "feed_responses": FEED_RESPONSES_SCHEMA,
    "subscriptions": SUBSCRIPTIONS_SCHEMA,
    "stream_commands": STREAM_COMMANDS_SCHEMA,
    "subscriber_events": SUBSCRIBER_EVENTS_SCHEMA,
    "api_requests": API_REQUESTS_SCHEMA,
    "outbound_messages": OUTBOUND_MESSAGES_SCHEMA,
    "analysis_jobs": ANALYSIS_JOBS_SCHEMA,
    "log_entries": LOG_ENTRIES_SCHEMA,
}
