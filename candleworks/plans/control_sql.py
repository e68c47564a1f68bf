"""DuckDB reference SQL for the control queries."""

from candleworks.plans.shared_sql import (
    APPLIED_COMMANDS,
    SUBSCRIBER_DELTAS,
    INTERVAL_CODES,
    STREAM_ID,
    VALID_SUBSCRIPTIONS,
    minute,
    seconds,
    step,
)

_REGISTERED_STREAM_IDS = (
    "(select stream_id from stream_commands where command = 'start')"
)

SUBSCRIPTION_VALIDATE = rf"""
with filled as (
    select subscription_id, coalesce(regexp_full_match(symbol, '[\pL\pN]+'), false) as good_symbol,
        if(good_symbol, upper(symbol), symbol) as symbol, coalesce(interval_code, '1m') as interval_code,
        coalesce(candle_limit, 100) as candle_limit
    from subscriptions)
select subscription_id, symbol, interval_code, candle_limit,
    concat_ws(',', if(good_symbol, null, 'symbol'), if(interval_code in ({INTERVAL_CODES}), null, 'interval'),
        if(candle_limit between 1 and 1000, null, 'limit')) as errors,
    if(errors = '', {STREAM_ID}, null) as stream_id
from filled"""

NEW_SUBSCRIPTIONS = f"""
with {VALID_SUBSCRIPTIONS}
select {STREAM_ID} as stream_id, * from valid where stream_id not in {_REGISTERED_STREAM_IDS}
qualify row_number() over (partition by stream_id order by requested_at, subscription_id) = 1"""

KNOWN_STREAMS = f"""
select request_id, requested_at, route, stream_id from api_requests
where route in ('pause', 'resume', 'stop') and stream_id in {_REGISTERED_STREAM_IDS}"""

REFUSED_CONNECTIONS = f"""
select distinct event_id, happened_at, stream_id, subscriber_id,
    if(stream_id in {_REGISTERED_STREAM_IDS}, 'too_early', 'unknown') as reason
from subscriber_events e
where kind = 'join' and not exists (
    from stream_commands c where c.stream_id = e.stream_id and command = 'start' and issued_at <= happened_at)"""

STREAM_REGISTRY = f"""
with {APPLIED_COMMANDS}
select stream_id, last(status order by n) as status, unnest(first(config order by n)),
    min(issued_at) as started_at, max(issued_at) as last_updated
from applied group by stream_id"""

STREAM_STATUS_HISTORY = f"""
with {APPLIED_COMMANDS},
changes as (from applied qualify status is distinct from lag(status) over (partition by stream_id order by n))
select stream_id, row_number() over stream as period_no, status, issued_at as valid_from,
    lead(issued_at) over stream as valid_to, {seconds("valid_from", "valid_to")} as seconds
from changes window stream as (partition by stream_id order by n)"""

ACTIVE_GATE = f"""
with {APPLIED_COMMANDS},
instants as (select stream_id, issued_at, last(status order by n) as status from applied group by all)
select topic, partition_no, msg_offset, appended_at
from topic_records asof join instants on topic = stream_id and appended_at >= issued_at
where status = 'active'"""

STALE_STREAMS = f"""
select stream_id, max(appended_at) as last_record_at,
    {seconds("max(appended_at)", "(select max(appended_at) from topic_records)")} as silent_seconds,
    coalesce({seconds("max(appended_at)", "(select max(appended_at) from topic_records)")}
        > 2 * if(interval_code = '1M', 31 * 86400, coalesce(epoch({step()}), 60)), true) as stale
from ({STREAM_REGISTRY}) left join topic_records on topic = stream_id
where status = 'active' group by stream_id, interval_code"""

SUBSCRIBER_SESSIONS_STREAM = f"""
with {SUBSCRIBER_DELTAS}
select event_id as join_event_id, stream_id, subscriber_id, happened_at as joined_at,
    lead(happened_at) over pair as ended_at, lead(kind) over pair as end_kind,
    {seconds("joined_at", "ended_at")} as seconds
from steps where step <> 0
window pair as (partition by stream_id, subscriber_id order by happened_at, event_id)
qualify step = 1"""

LIVE_SUBSCRIBERS = """
select stream_id, subscriber_id, min(happened_at) as member_since from subscriber_events e
where kind = 'join' and not exists (
    from subscriber_events later
    where later.stream_id = e.stream_id and later.subscriber_id = e.subscriber_id and later.kind <> 'join'
        and (later.happened_at, later.event_id) > (e.happened_at, e.event_id))
group by all"""

SUBSCRIBER_FANOUT = f"""
select topic, partition_no, msg_offset, subscriber_id, octet_length(payload)::int as payload_bytes
from topic_records join ({LIVE_SUBSCRIBERS}) on topic = stream_id"""

PEAK_SUBSCRIBERS = f"""
with {SUBSCRIBER_DELTAS},
measured as (select *, sum(step) over (partition by stream_id order by happened_at) as audience from steps)
select stream_id, count(distinct subscriber_id) filter (kind = 'join') as subscribers,
    max(audience)::bigint as peak, first(happened_at order by audience desc, happened_at) as peak_at,
    last(audience order by happened_at)::bigint as final_audience
from measured group by stream_id having subscribers > 0"""

LIVE_BROADCAST = f"""
select topic, partition_no, msg_offset, subscriber_id, appended_at
from ({ACTIVE_GATE}) join subscriber_events on topic = stream_id and happened_at <= appended_at
group by all having arg_max(kind, (happened_at, event_id)) = 'join'"""

RATE_LIMIT = """
with recursive calls as materialized (
    select request_id, client_id, requested_at, epoch_us(requested_at) as micros,
        row_number() over (partition by client_id order by requested_at, request_id) as n
    from api_requests where client_id <> ''),
decided(client_id, n, micros, unexpired) as (
    select client_id, n, micros, []::bigint[] from calls where n = 1
    union all
    select c.client_id, c.n, c.micros, list_filter(
        if(len(unexpired) < 100, list_append(unexpired, d.micros), unexpired),
        lambda admitted_at: c.micros - admitted_at < 60000000)
    from decided d join calls c on c.client_id = d.client_id and c.n = d.n + 1)
select request_id, client_id, requested_at, len(unexpired)::int as in_window, in_window < 100 as admitted
from calls join decided using (client_id, n)"""

RATE_LIMIT_STREAM = f"""
select client_id, {minute("requested_at")} as minute_start, count(*) filter (admitted) as admitted,
    count(*) filter (not admitted) as rejected
from ({RATE_LIMIT}) group by 1, 2"""

CONTROL_REQUESTS = rf"""
with screened as (
    select r.*, admitted, case
        when route <> 'start' then stream_id
        when regexp_full_match(config.symbol, '[\pL\pN]+') and coalesce(config.interval_code, '1m') in ({INTERVAL_CODES})
            and coalesce(config.candle_limit, 100) between 1 and 1000
        then 'venue-' || lower(upper(config.symbol)) || '-' || coalesce(config.interval_code, '1m') end as target
    from api_requests r left join ({RATE_LIMIT}) using (request_id)),
placed as (
    select *, count(*) filter (admitted and route = 'start' and target is not null) over (
        partition by target order by requested_at, request_id
        rows between unbounded preceding and 1 preceding) > 0 as known
    from screened)
select request_id,
    case when admitted is null then 'no_key' when not admitted then 'throttled'
        when route = 'start' and target is null then 'invalid' when route = 'start' and known then 'exists'
        when route in ('pause', 'resume', 'stop') and not known then 'not_found' else 'ok' end as outcome,
    if(route = 'start' and outcome = 'ok', target, null) as registered_stream
from placed"""

HEAVY_CLIENTS = """
select client_id, count(*) as estimated_requests, (sum(count(*)) over ())::bigint as total
from api_requests where client_id <> '' group by client_id
qualify estimated_requests * 200 >= total"""
