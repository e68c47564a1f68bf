"""DuckDB SQL definitions of the expected results of the topic queries."""

from candleworks.plans.shared_sql import (
    SUBSCRIBER_DELTAS,
    INTERVAL_CODES,
    CURRENT_CANDLES,
    FIELDS,
    PARSED_RECORDS,
    STREAM_ID,
    json_kind,
)
from candleworks.schemas import CANDLE_FIELDS

_IS_STREAM_TOPIC = f"regexp_full_match(topic, 'venue-[^-]+-[^-]+') and split_part(topic, '-', 3) in ({INTERVAL_CODES})"
_SERIES_COLUMNS = f"""
    if({_IS_STREAM_TOPIC}, upper(split_part(topic, '-', 2)), null) as symbol,
    if({_IS_STREAM_TOPIC}, split_part(topic, '-', 3), null) as interval_code"""
_JSON_OBJECT_MESSAGES = """
objects as (
    select *, try_cast(content_json as json) as parsed from outbound_messages where json_type(parsed) = 'OBJECT')"""

STREAM_IDENTITY = f"""
select distinct symbol, interval_code, {STREAM_ID} as stream_id,
    interval_code in ({INTERVAL_CODES}) and regexp_full_match(symbol, '[^-]+') and upper(lower(symbol)) = symbol
        as reversible
from candle_revisions"""

PAYLOAD_TEXT = f"with {PARSED_RECORDS} select topic, partition_no, msg_offset, text as payload_text from texts"

CANDLE_PARSE = f"""
with {PARSED_RECORDS}
select topic, partition_no, msg_offset, {_SERIES_COLUMNS}, {FIELDS} from records where {_IS_STREAM_TOPIC}"""

TOPIC_SINK = f"""
with {CURRENT_CANDLES}
select {STREAM_ID} as topic, count(*) as records, 0::bigint as first_offset, count(*) as next_offset
from candles group by 1"""

MESSAGE_PUBLISH = f"""
with {_JSON_OBJECT_MESSAGES}
select message_id, topic, row_number() over (partition by topic order by sent_at, message_id) - 1 as msg_offset,
    content_json as payload, list_unique(json_keys(parsed))::int as key_count
from objects"""

TOPIC_SCAN = """
select topic, partition_no, msg_offset, appended_at, octet_length(payload)::int as payload_bytes
from topic_records"""

TOPIC_TAIL = f"""
with {PARSED_RECORDS}
select topic, partition_no, msg_offset, {json_kind("parsed")} as json_kind,
    if(json_kind = 'object', list_unique(json_keys(parsed)), null)::int as key_count, text as value_json
from texts where appended_at >= timestamptz '2024-02-15 00:00:00Z' and parsed is not null"""

TOPIC_QUARANTINE = f"""
with {PARSED_RECORDS},
counted as (
    select *, {" + ".join(f"({name} is not null)::int" for name in CANDLE_FIELDS)} as readable_fields
    from records where starts_with(topic, 'venue-'))
select topic, partition_no, msg_offset,
    case when coalesce(octet_length(payload), 0) = 0 then 'empty' when parsed is null then 'not_json'
        when json_type(parsed) <> 'OBJECT' then 'not_object' when readable_fields = 0 then 'no_fields'
        when open_time is null then 'no_open_time' else 'incomplete' end as reason,
    readable_fields
from counted where readable_fields < 11"""

TOPIC_CATALOG = f"""
select topic, partition_no, {_SERIES_COLUMNS}, count(*) as records, min(msg_offset) as first_offset,
    max(msg_offset) + 1 as next_offset, sum(coalesce(octet_length(payload), 0))::bigint as payload_bytes,
    min(appended_at) as first_appended_at, max(appended_at) as last_appended_at
from topic_records group by topic, partition_no"""

ORDERED_REPLAY = """
select topic, row_number() over (partition by topic order by appended_at, partition_no, msg_offset) as replay_no,
    partition_no, msg_offset, appended_at, octet_length(payload)::int as payload_bytes
from topic_records"""

TOPIC_COMPACTION = f"""
with {PARSED_RECORDS}
select topic, partition_no, msg_offset, open_time, copies - 1 as superseded from topic_candles
union all
select topic, partition_no, msg_offset, open_time, 0 from records where open_time is null"""

MESSAGE_SCHEMA_PROFILE = f"""
with {_JSON_OBJECT_MESSAGES},
counted as (select *, count(*) over (partition by topic) as total from objects),
fields as (
    select topic, sent_at, total, field.key as field_name, {json_kind("field.value")} as json_kind
    from counted, json_each(parsed) as field
    qualify row_number() over (partition by message_id, field.key order by field.id desc) = 1)
select topic, field_name, json_kind, count(*) as messages, count(*) / total as share,
    min(sent_at) as first_sent_at, max(sent_at) as last_sent_at
from fields group by topic, field_name, json_kind, total"""

TAIL_CONSUMERS = f"""
with {PARSED_RECORDS}, {SUBSCRIBER_DELTAS},
consumers as (
    select *, lead(happened_at) over (partition by stream_id, subscriber_id order by happened_at, event_id) as ended_at
    from steps where step <> 0 qualify step = 1)
select event_id as join_event_id, partition_no, topic, subscriber_id, count(parsed) as frames,
    count(*) - count(parsed) as skipped, min(msg_offset) filter (parsed is not null) as first_offset,
    max(msg_offset) filter (parsed is not null) as last_offset
from consumers join texts on topic = stream_id
where appended_at >= happened_at and (ended_at is null or appended_at < ended_at) group by all"""
