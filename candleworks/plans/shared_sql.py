"""DuckDB SQL fragments shared by the reference queries. They favour readability over scalability."""

from candleworks.schemas import CANDLE_FIELDS

FIELDS = ", ".join(CANDLE_FIELDS)
SERIES_WINDOW = "partition by symbol, interval_code order by open_time"
STREAM_ID = "'venue-' || lower(symbol) || '-' || interval_code"
INTERVAL_CODES = "'1m', '3m', '5m', '15m', '30m', '1h', '2h', '4h', '6h', '8h', '12h', '1d', '3d', '1w', '1M'"


def utc(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})"


def step(code: str = "interval_code") -> str:
    """Return SQL that converts an interval code to an INTERVAL, or null if the code is unknown."""
    unit = (
        f"case right({code}, 1) when 'm' then interval 1 minute when 'h' then interval 1 hour "
        "when 'd' then interval 1 day when 'w' then interval 7 day else interval 1 month end"
    )
    return f"(case when {code} in ({INTERVAL_CODES}) then try_cast({code}[:-2] as int) * {unit} end)"


def bucket(timestamp: str, code: str = "interval_code", later: int | str = 0) -> str:
    """Return SQL for the start of the time bucket containing ``timestamp``, shifted forward by ``later`` buckets."""
    origin = f"if({code} = '1w', timestamp '1970-01-05', timestamp '1970-01-01')"
    return utc(
        f"time_bucket({step(code)}, {utc(timestamp)}, {origin}) + {later} * {step(code)}"
    )


def minute(timestamp: str, later: int | str = 0) -> str:
    return utc(f"date_trunc('minute', {utc(timestamp)}) + {later} * interval 1 minute")


def seconds(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def json_kind(value: str) -> str:
    return (
        f"case json_type({value}) when 'VARCHAR' then 'string' when 'BIGINT' then 'number' "
        f"when 'UBIGINT' then 'number' when 'DOUBLE' then 'number' else lower(json_type({value})) end"
    )


def moving_average_sql(window_size: int, window_spec: str = SERIES_WINDOW) -> str:
    over_clause = f"over ({window_spec} rows {window_size - 1} preceding)"
    return f"case when count(close_price) {over_clause} = {window_size} then avg(close_price) {over_clause} end"


def rsi_ctes(source_table: str, partition_keys: str) -> str:
    """Return recursive CTEs that compute the RSI of ``source_table``, with the result in the ``strengths`` CTE."""
    over_clause = f"over (partition by {partition_keys} order by open_time)"
    return f"""
moves as materialized (
    select dense_rank() over (order by {partition_keys}) as series, {partition_keys}, open_time, close_price,
        row_number() {over_clause} as n, coalesce(close_price - lag(close_price) {over_clause}, 0) as move
    from {source_table} where close_price is not null),
smoothed(series, n, gain, loss) as (
    select series, 15::bigint, sum(greatest(move, 0)) / 14, sum(greatest(-move, 0)) / 14
    from moves where n <= 15 group by series
    union all
    select m.series, m.n, (gain * 13 + greatest(move, 0)) / 14, (loss * 13 + greatest(-move, 0)) / 14
    from smoothed s join moves m on m.series = s.series and m.n = s.n + 1),
strengths as (
    select {partition_keys}, open_time, close_price, if(gain + loss = 0, 50, 100 * gain / (gain + loss)) as rsi
    from moves left join smoothed using (series, n))"""


def latest_revisions_sql(condition: str = "true") -> str:
    return f"""(
    select symbol, interval_code, {FIELDS}, revision from candle_revisions
    where open_time is not null and {condition}
    qualify row_number() over (partition by symbol, interval_code, open_time order by revision desc) = 1)"""


CURRENT_CANDLES = f"candles as {latest_revisions_sql()}"
ON_TIME_CANDLES = (
    f"timely as {latest_revisions_sql('received_at < ' + bucket('open_time', later=3))}"
)

TICK_AGGREGATES = """
    first(price order by traded_at, trade_id) as open_price, max(price) as high_price,
    min(price) as low_price, last(price order by traded_at, trade_id) as close_price, sum(qty) as volume,
    close_time, sum(price * qty) as quote_volume, count(*) as trades,
    coalesce(sum(qty) filter (taker_buy), 0) as taker_buy_base,
    coalesce(sum(price * qty) filter (taker_buy), 0) as taker_buy_quote"""

APPLIED_COMMANDS = """
numbered as (
    select *, row_number() over (partition by stream_id order by issued_at, command_id) as n
    from stream_commands),
since_start as (
    select *, min(n) filter (command = 'start') over (partition by stream_id) as start_n from numbered
    qualify n = start_n or (n > start_n and command in ('pause', 'resume', 'stop'))),
applied as (
    select *, case command when 'pause' then 'paused' when 'stop' then 'stopped' else 'active' end as status
    from since_start qualify coalesce(n <= min(n) filter (command = 'stop') over (partition by stream_id), true))"""

SUBSCRIBER_DELTAS = """
steps as (
    select *, (kind = 'join')::int - lag((kind = 'join')::int, 1, 0) over (
        partition by stream_id, subscriber_id order by happened_at, event_id) as step
    from (select distinct * from subscriber_events))"""

VALID_SUBSCRIPTIONS = rf"""
valid as (
    select subscription_id, requested_at, upper(symbol) as symbol,
        coalesce(interval_code, '1m') as interval_code, coalesce(candle_limit, 100) as candle_limit
    from subscriptions
    where regexp_full_match(symbol, '[\pL\pN]+') and coalesce(interval_code, '1m') in ({INTERVAL_CODES})
        and coalesce(candle_limit, 100) between 1 and 1000),
started as (
    from valid
    qualify row_number() over (partition by symbol, interval_code order by requested_at, subscription_id) = 1)"""


def _entry_integer(position: int) -> str:
    text = f"(entry ->> {position})"
    return rf"case when regexp_full_match({text}, '[+-]?\d+') then try_cast({text} as bigint) end"


def _entry_time(position: int) -> str:
    millis = _entry_integer(position)
    return utc(
        f"epoch_ms(case when {millis} between -62135596800000 and 253402300799999 then {millis} end)"
    )


def _entry_number(position: int) -> str:
    number = f"try_cast(entry ->> {position} as double)"
    return f"case when isfinite({number}) then {number} end"


FEED_ENTRIES = f"""
bodies as (select distinct *, try_cast(body as json) as parsed from feed_responses),
polls as (
    select *, case
        when not coalesce(http_status between 200 and 299, false) then 'http_error'
        when json_type(parsed) is distinct from 'ARRAY'
            or not list_has_all(['ARRAY'], json_type(parsed, '$[*]')) then 'not_an_array' end as failure
    from bodies),
raw_entries as (
    select poll_id, symbol, interval_code, polled_at, len(items) as body_entries, unnest(items) as entry,
        (generate_subscripts(items, 1) - 1)::int as entry_index
    from (select *, json_extract(parsed, '$[*]') as items from polls where failure is null)),
entries as (
    select *, {STREAM_ID} as topic, {_entry_integer(0)} as open_ms, {_entry_time(0)} as open_time,
        {_entry_number(1)} as open_price, {_entry_number(2)} as high_price, {_entry_number(3)} as low_price,
        {_entry_number(4)} as close_price, {_entry_number(5)} as volume, {_entry_time(6)} as close_time,
        {_entry_number(7)} as quote_volume, {_entry_integer(8)} as trades,
        {_entry_number(9)} as taker_buy_base, {_entry_number(10)} as taker_buy_quote,
        list_position([{", ".join(f"{name} is null" for name in CANDLE_FIELDS)}], true) - 1 as first_null
    from raw_entries),
sound as (from entries where first_null is null),
feed_candles as (
    from sound
    qualify row_number() over (partition by topic, open_time order by poll_id desc, entry_index desc) = 1)"""


def _payload_time(key: str) -> str:
    text = f"(parsed ->> '{key}')"
    iso_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
    return (
        f"case when regexp_full_match({text}, '{iso_pattern}') then try_cast({text} || 'Z' as timestamptz) "
        rf"when regexp_full_match({text}, '{iso_pattern}(Z|[+-]\d\d:\d\d)') then try_cast({text} as timestamptz) end"
    )


def _payload_number(key: str, sql_type: str = "double") -> str:
    json_types = "'BIGINT', 'UBIGINT'" + (", 'DOUBLE'" if sql_type == "double" else "")
    return f"case when json_type(parsed, '{key}') in ({json_types}) then try_cast(parsed ->> '{key}' as {sql_type}) end"


PARSED_RECORDS = f"""
texts as (select *, try(decode(payload)) as text, try_cast(text as json) as parsed from topic_records),
records as (
    select *, {_payload_time("open_time")} as open_time, {_payload_number("open")} as open_price,
        {_payload_number("high")} as high_price, {_payload_number("low")} as low_price,
        {_payload_number("close")} as close_price, {_payload_number("volume")} as volume,
        {_payload_time("close_time")} as close_time, {_payload_number("quote_volume")} as quote_volume,
        {_payload_number("trades", "bigint")} as trades, {_payload_number("taker_buy_base")} as taker_buy_base,
        {_payload_number("taker_buy_quote")} as taker_buy_quote
    from texts),
topic_candles as (
    select *, count(*) over (partition by topic, open_time) as copies from records where open_time is not null
    qualify row_number() over (
        partition by topic, open_time order by appended_at desc, partition_no desc, msg_offset desc) = 1)"""
