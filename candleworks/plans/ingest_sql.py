"""DuckDB reference SQL for the ingest queries."""

from candleworks.plans.shared_sql import (
    APPLIED_COMMANDS,
    FEED_ENTRIES,
    FIELDS,
    PARSED_RECORDS,
    STREAM_ID,
    VALID_SUBSCRIPTIONS,
    seconds,
    step,
    rsi_ctes,
)

LAST_POLLS = "answers as (from polls qualify poll_id = max(poll_id) over (partition by symbol, interval_code))"

RESPONSE_EXPLODE = f"""
with {FEED_ENTRIES}
select poll_id, entry_index, symbol, interval_code, json_array_length(entry)::int as positions, open_ms
from entries"""

CANDLE_DECODE = f"with {FEED_ENTRIES} select poll_id, entry_index, symbol, interval_code, {FIELDS} from sound"

FEED_QUARANTINE = f"""
with {FEED_ENTRIES}
select poll_id, -1 as entry_index, symbol, interval_code, failure as reason, null::int as bad_position
from polls where failure is not null
union all
select poll_id, entry_index, symbol, interval_code,
    if(json_array_length(entry) < 11, 'too_short', 'bad_number'),
    if(json_array_length(entry) < 11, null, first_null)
from entries where first_null is not null"""

BAD_RECORD_SPLIT = f"""
select symbol, interval_code, coalesce(reason, 'sound') as route, count(*) as items
from (from ({CANDLE_DECODE}) union all by name from ({FEED_QUARANTINE}))
group by all"""

FEED_SCAN = f"""
with {FEED_ENTRIES}, {VALID_SUBSCRIPTIONS}, {LAST_POLLS}
select s.symbol, s.interval_code, subscription_id, a.poll_id,
    case when a.poll_id is null then 'no_response' when failure = 'not_an_array' then 'bad_body'
        else coalesce(failure, 'ok') end as outcome,
    if(outcome = 'ok', least(json_array_length(parsed), candle_limit), null)::int as entries,
    open_ms as first_open_ms
from started s
left join answers a using (symbol, interval_code)
left join entries e on e.poll_id = a.poll_id and entry_index = greatest(body_entries - candle_limit, 0)"""

CANDLE_INGEST = (
    f"with {FEED_ENTRIES} select poll_id, entry_index, topic, {FIELDS} from sound"
)

SUBSCRIBED_INGEST = f"""
with {FEED_ENTRIES}, {VALID_SUBSCRIPTIONS}
select poll_id, entry_index, subscription_id, topic, open_time, close_price
from sound join started using (symbol, interval_code)
where polled_at >= requested_at and entry_index >= body_entries - candle_limit"""

FEED_TO_RSI_TOPIC = f"""
with recursive {FEED_ENTRIES}, {rsi_ctes("feed_candles", "topic")}
select 'analysis-rsi-' || topic as result_topic, open_time, close_price, rsi from strengths"""

FEED_TOPIC_RECONCILE = f"""
with {FEED_ENTRIES}, {PARSED_RECORDS}
select topic, open_time, f.close_price as feed_close, t.close_price as topic_close,
    case when t.msg_offset is null then 'feed_only' when f.poll_id is null then 'topic_only'
        when feed_close = topic_close then 'same' else 'differs' end as verdict
from feed_candles f full join topic_candles t using (topic, open_time)
where topic in (select topic from feed_candles)"""

POLL_SCHEDULE = f"""
with {FEED_ENTRIES}, {VALID_SUBSCRIPTIONS}, {LAST_POLLS}
select symbol, interval_code, polled_at as last_polled_at,
    if(poll_id is null, null, failure is not null) as last_failed,
    case when http_status // 100 = 4 and http_status <> 429 and polled_at >= requested_at then null
        else greatest(requested_at, polled_at + to_seconds(
            case when last_failed then 5 when interval_code = '1M' then 31 * 86400 else epoch({step()}) end))
    end as due_at
from started left join answers using (symbol, interval_code)"""

POLL_OUTAGES = f"""
with {FEED_ENTRIES},
ordered as (
    select *, count(*) filter (failure is null) over series as run, lead(polled_at) over series as next_at
    from polls window series as (partition by symbol, interval_code order by polled_at, poll_id))
select first(poll_id order by polled_at, poll_id) as first_poll_id, symbol, interval_code,
    min(polled_at) as began_at, count(*) as failed_polls,
    last(next_at order by polled_at, poll_id) as recovered_at, {seconds("began_at", "recovered_at")} as seconds
from ordered where failure is not null group by symbol, interval_code, run"""

SUBSCRIPTION_PROBE = f"""
with {VALID_SUBSCRIPTIONS},
probed as (
    select v.*, poll_id, case
        when (v.symbol, v.interval_code) not in (select (symbol, interval_code) from feed_responses)
            or (http_status // 100 = 4 and http_status <> 429) then 'unlisted'
        when http_status // 100 = 2 and json_valid(body) then 'started' else 'probe_failed' end as verdict
    from valid v left join feed_responses r
        on (v.symbol, v.interval_code) = (r.symbol, r.interval_code) and polled_at >= requested_at
    qualify row_number() over (partition by subscription_id order by polled_at, poll_id) = 1),
judged as (
    select *, bool_or(verdict = 'started') over (
        partition by symbol, interval_code order by requested_at, subscription_id
        rows between unbounded preceding and 1 preceding) as known
    from probed)
select subscription_id, if(known, 'exists', coalesce(verdict, 'invalid')) as outcome,
    if(known, null, poll_id) as poll_id
from subscriptions left join judged using (subscription_id)"""

CONTROLLED_FEED = f"""
with {FEED_ENTRIES}, {APPLIED_COMMANDS},
moments as (select poll_id, {STREAM_ID} as topic, polled_at from polls),
statuses as (
    select poll_id, topic, coalesce(arg_max(status, n), 'unknown') as status
    from moments left join applied on stream_id = topic and issued_at <= polled_at group by poll_id, topic),
connected as (
    select poll_id, subscriber_id
    from moments join applied a on a.stream_id = topic and command = 'start'
        join subscriber_events e on e.stream_id = topic and happened_at between issued_at and polled_at
    group by all having arg_max(kind, (happened_at, event_id)) = 'join'),
counted as (
    select *, (select count(*) from connected where poll_id = s.poll_id) as subscribers,
        (select count(*) from sound where poll_id = s.poll_id and status = 'active') as records
    from statuses s)
select *, subscribers * records as deliveries from counted"""
