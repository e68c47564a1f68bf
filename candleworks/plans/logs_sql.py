"""DuckDB reference SQL for the log queries."""

from candleworks.plans.shared_sql import bucket, utc

_VALID_ENTRIES = """(
    from log_entries
    where service <> '' and log_level is not null and message is not null
        and (metadata_json is null or json_type(try_cast(metadata_json as json)) = 'OBJECT'))"""
_IS_ERROR = "upper(log_level) in ('ERROR', 'FATAL', 'CRITICAL')"
_RECEIVED_AT_UTC = utc("received_at")

LOG_NORMALIZE = f"""
select log_id, received_at, service, strftime({_RECEIVED_AT_UTC}, '%Y%m%d') as log_date, log_level, message,
    case when client_time <> '' then client_time
        when epoch_us(received_at) % 1000000 = 0 then strftime({_RECEIVED_AT_UTC}, '%Y-%m-%dT%H:%M:%S')
        else strftime({_RECEIVED_AT_UTC}, '%Y-%m-%dT%H:%M:%S.%f') end as logged_time,
    coalesce(metadata_json, '{{}}') as metadata_json
from {_VALID_ENTRIES}"""

LOG_SINK = f"select * exclude (received_at) from ({LOG_NORMALIZE})"

LOG_SCAN = f"""
select log_id, row_number() over (order by received_at, log_id) as line_no, received_at, log_level, message
from ({LOG_NORMALIZE}) where service = 'ingest-service' and log_date = '20240229'"""

LOG_LEVEL_FILTER = f"""
select log_id,
    case upper(log_level) when 'NOTSET' then 0 when 'DEBUG' then 10 when 'WARN' then 30 when 'WARNING' then 30
        when 'ERROR' then 40 when 'FATAL' then 50 when 'CRITICAL' then 50 else 20 end as severity,
    '[' || service || '] ' || message as line
from {_VALID_ENTRIES} where severity >= 20"""

LOG_DAILY_SUMMARY = f"""
with days as (
    select service, {_RECEIVED_AT_UTC}::date as log_day, count(*) as entries,
        count(*) filter (upper(log_level) in ('WARN', 'WARNING')) as warnings,
        count(*) filter ({_IS_ERROR}) as errors
    from log_entries where service is not null group by all)
select d.*, d.errors / d.entries as error_share, d.errors - coalesce(b.errors, 0) as error_change
from days d left join days b on b.service = d.service and b.log_day = d.log_day - 1"""

LOG_ERROR_BURSTS = f"""
with errors as (
    select *, coalesce(received_at > lag(received_at) over (
        partition by service order by received_at, log_id) + interval 60 second, true) as begins
    from log_entries where service is not null and {_IS_ERROR}),
numbered as (
    select *, count(*) filter (begins) over (partition by service order by received_at, log_id) as burst
    from errors)
select first(log_id) filter (begins) as first_log_id, service, min(received_at) as began_at,
    max(received_at) as ended_at, count(*) as errors, first(message) filter (begins) as first_message
from numbered group by service, burst"""

STREAM_ERROR_REPORT = f"""
with parsed as (select *, try_cast(metadata_json as json) -> 'stream_id' as named from log_entries),
attributed as (select *, named ->> '$' as stream_id from parsed where json_type(named) = 'VARCHAR')
select stream_id, count(*) as entries, count(*) filter ({_IS_ERROR}) as errors,
    max(received_at) filter ({_IS_ERROR}) as last_error_at,
    last(message order by received_at, log_id) filter ({_IS_ERROR}) as last_error,
    stream_id in (select stream_id from stream_commands where command = 'start') as registered
from attributed group by stream_id"""

LOG_ERROR_ALERTS = f"""
select service, {bucket("received_at", "'5m'")} as window_start, count(*) filter ({_IS_ERROR}) as errors,
    count(*) as entries, min(received_at) filter ({_IS_ERROR}) as first_error_at
from log_entries where service is not null group by all having errors >= 5"""
