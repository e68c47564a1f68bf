"""DuckDB reference SQL for the output of the streaming queries once all input has been processed."""

from candleworks.plans.analysis_sql import BUYING_PRESSURE
from candleworks.plans.shared_sql import (
    FIELDS,
    TICK_AGGREGATES,
    ON_TIME_CANDLES,
    moving_average_sql,
    minute,
    latest_revisions_sql,
    rsi_ctes,
)

_DISTINCT_TICKS = "(select distinct * from trade_ticks)"

FINAL_CANDLES = f"with {ON_TIME_CANDLES} from timely"

RESULT_SINK = f"with {ON_TIME_CANDLES} select {BUYING_PRESSURE} from timely"

STREAMING_INDICATORS = f"""
with recursive {ON_TIME_CANDLES}, {rsi_ctes("timely", "symbol, interval_code")}
select symbol, interval_code, open_time, close_price, {moving_average_sql(5)} as moving_average, rsi
from timely left join strengths using (symbol, interval_code, open_time, close_price)"""

CANDLE_CHANGE_STREAM = f"""
with fresh as (
    select *, ({FIELDS}) as fields from candle_revisions where open_time is not null
    qualify revision = max(revision) over (
        partition by symbol, interval_code, open_time order by received_at, revision))
select revision, symbol, interval_code, open_time,
    if(row_number() over candle = 1, 'new', 'changed') as change_kind, close_price, volume
from fresh window candle as (partition by symbol, interval_code, open_time order by revision)
qualify fields is distinct from lag(fields) over candle"""

STREAMING_BARS = f"""
with placed as (
    select *, {minute("traded_at")} as open_time, {minute("traded_at", 1)} - interval 1 millisecond as close_time
    from {_DISTINCT_TICKS} where price is not null and qty is not null and received_at < {minute("traded_at", 3)})
select symbol, open_time, {TICK_AGGREGATES} from placed group by all"""

SLIDING_AVERAGE_STREAM = f"""
with counted as (
    select *, unnest([0, -1, -2, -3, -4]) as back from {_DISTINCT_TICKS}
    where price > 0 and qty > 0 and received_at <= traded_at + interval 2 minute)
select symbol, {minute("traded_at", "back")} as window_start, count(*) as ticks, avg(price) as average,
    sum(price * qty) / sum(qty) as vwap
from counted group by all"""

_FINISHED_IN_TIME = (
    "interval_code = '1m' and received_at >= open_time + interval 1 minute "
    "and received_at < open_time + interval 3 minute"
)

TICK_CANDLE_STREAM_JOIN = f"""
select trade_id, t.symbol, open_time, price, low_price, high_price,
    case when price < low_price then 'below' when price > high_price then 'above' else 'inside' end as placement
from {_DISTINCT_TICKS} t join {latest_revisions_sql(_FINISHED_IN_TIME)} c
    on c.symbol = t.symbol and open_time = {minute("traded_at")}
where received_at < open_time + interval 3 minute
    and price is not null and low_price is not null and high_price is not null"""
