"""DuckDB reference SQL for the analysis queries."""

from candleworks.plans.shared_sql import (
    SERIES_WINDOW,
    CURRENT_CANDLES,
    PARSED_RECORDS,
    moving_average_sql,
    latest_revisions_sql,
    rsi_ctes,
    utc,
)

BUYING_PRESSURE = """
    symbol, interval_code, open_time,
    if(open_price > 0, (high_price - low_price) / open_price, null) as relative_range,
    if(volume > 0, taker_buy_base / volume, null) as taker_share, taker_share > 0.6::double as buyer_led"""

SIMPLE_AVERAGE = f"""
with {CURRENT_CANDLES} select symbol, interval_code, avg(close_price) as average from candles group by all"""

MOVING_AVERAGE_GROUPED = """
select symbol, interval_code, avg(close_price) as moving_average, count(*) as copies
from candle_revisions group by all"""

MOVING_AVERAGE = f"""
with {CURRENT_CANDLES}
select symbol, interval_code, open_time, close_price, {moving_average_sql(5)} as moving_average from candles"""

CUSTOM_ANALYSIS = f"with {CURRENT_CANDLES} select {BUYING_PRESSURE} from candles"

NAMED_ANALYSIS = f"""
with {PARSED_RECORDS},
topics as (select topic, list(close_price order by open_time desc) as closes from topic_candles group by topic),
jobs as (
    select *, coalesce(analysis_type, 'simple') as kind, coalesce(window_size, 5) as size,
        case when job_name is null or topic is null then 'invalid'
            when kind not in ('simple', 'moving_average') then 'unsupported'
            when kind = 'moving_average' and size < 1 then 'bad_window' else 'done' end as status
    from analysis_jobs)
select job_id, status, job_name || '-' || kind as query_name, coalesce(len(closes), 0) as candles,
    case when kind = 'simple' then list_avg(closes)
        when list_count(closes[:size]) = size then list_avg(closes[:size]) end as result
from jobs left join topics using (topic) where status = 'done'
union all by name
select job_id, status from jobs where status <> 'done'"""

RUNNING_AVERAGE = f"""
with {PARSED_RECORDS}
select topic, count(*) as candles, count(close_price) as priced, avg(close_price) as average
from topic_candles group by topic"""

TOPIC_MOVING_AVERAGE = f"""
with {PARSED_RECORDS}
select 'analysis-moving_average-' || topic as result_topic, open_time, close_price,
    {moving_average_sql(5, "partition by topic order by open_time")} as moving_average
from topic_candles"""

RESULT_TOPIC_SINK = f"select 'analysis-simple-' || topic as result_topic, average from ({RUNNING_AVERAGE})"

_WINDOWS = f"*, {moving_average_sql(5)} as average, list(revision) over ({SERIES_WINDOW} rows 4 preceding) as revisions"

MOVING_AVERAGE_REFRESH = f"""
with earlier as (select {_WINDOWS} from {latest_revisions_sql("received_at < timestamptz '2024-02-15 00:00:00Z'")}),
later as (select {_WINDOWS} from {latest_revisions_sql()})
select symbol, interval_code, open_time, if(earlier.revision is null, 'insert', 'update') as change_kind,
    earlier.average as old_average, later.average as new_average
from later left join earlier using (symbol, interval_code, open_time)
where later.revisions is distinct from earlier.revisions"""

RSI = f"with recursive {CURRENT_CANDLES}, {rsi_ctes('candles', 'symbol, interval_code')} from strengths"

MACD = f"""
with recursive {CURRENT_CANDLES},
closes as materialized (
    select *, row_number() over ({SERIES_WINDOW}) as n from candles where close_price is not null),
lines(symbol, interval_code, open_time, ema_fast, ema_slow, macd, signal_line, n) as (
    select symbol, interval_code, open_time, close_price, close_price, 0::double, 0::double, n
    from closes where n = 1
    union all
    select c.symbol, c.interval_code, c.open_time, ema_fast + 2 / 13 * (close_price - ema_fast) as fast,
        ema_slow + 2 / 27 * (close_price - ema_slow) as slow, fast - slow,
        signal_line + 2 / 10 * (fast - slow - signal_line), c.n
    from lines l join closes c on c.symbol = l.symbol and c.interval_code = l.interval_code and c.n = l.n + 1)
select * exclude (n) from lines"""

AVERAGE_TRUE_RANGE = f"""
with recursive {CURRENT_CANDLES},
ranges as materialized (
    select symbol, interval_code, open_time, row_number() over series as n,
        greatest(high_price - low_price, abs(high_price - lag(close_price) over series),
            abs(low_price - lag(close_price) over series)) as true_range
    from candles where high_price >= low_price and close_price is not null window series as ({SERIES_WINDOW})),
smoothed(symbol, interval_code, n, atr) as (
    select symbol, interval_code, 14::bigint, avg(true_range) from ranges where n <= 14 group by 1, 2
    union all
    select r.symbol, r.interval_code, r.n, (atr * 13 + true_range) / 14
    from smoothed s join ranges r on r.symbol = s.symbol and r.interval_code = s.interval_code and r.n = s.n + 1)
select symbol, interval_code, open_time, true_range, atr
from ranges left join smoothed using (symbol, interval_code, n)"""

VOLATILITY_BANDS = f"""
with {CURRENT_CANDLES}
select symbol, interval_code, open_time, close_price, {moving_average_sql(20)} as middle_band,
    middle_band + 2 * stddev_pop(close_price) over recent as upper_band,
    middle_band - 2 * stddev_pop(close_price) over recent as lower_band
from candles window recent as ({SERIES_WINDOW} rows 19 preceding)"""

MOVING_AVERAGE_CROSSOVERS = f"""
with {CURRENT_CANDLES},
averages as (
    select *, {moving_average_sql(5)} as fast_average, {moving_average_sql(20)} as slow_average
    from candles where close_price is not null)
select symbol, interval_code, open_time, if(fast_average > slow_average, 'up', 'down') as direction,
    fast_average, slow_average
from averages where abs(fast_average - slow_average) > 1e-9 * abs(slow_average)
qualify direction <> lag(direction) over ({SERIES_WINDOW})"""

WINDOW_SIZE_SWEEP = f"""
with {CURRENT_CANDLES},
histories as (
    select *, list(close_price) over ({SERIES_WINDOW} rows between 20 preceding and 1 preceding) as history
    from candles where close_price > 0 qualify len(history) = 20)
select symbol, interval_code, window_size, count(*) as scored,
    avg(abs(list_avg(history[-window_size:]) - close_price) / close_price) as mean_relative_error
from (select *, unnest([2, 3, 5, 10, 20]) as window_size from histories) group by all"""

VOLUME_SPIKES = f"""
with {CURRENT_CANDLES}
select symbol, interval_code, open_time, volume, median(volume) over earlier as usual_volume,
    volume / usual_volume as ratio
from candles where volume >= 0 window earlier as ({SERIES_WINDOW} rows between 20 preceding and 1 preceding)
qualify count(*) over earlier = 20 and usual_volume > 0 and ratio > 4"""

TOPIC_CUSTOM_ANALYSIS = f"""
with {PARSED_RECORDS}
select topic, {utc("open_time")}::date as trade_day, count(*) as candles, max(high_price) as day_high,
    min(low_price) as day_low, sum(volume) as day_volume, count(*) filter (close_price > close_before) as rises
from (select *, lag(close_price) over (partition by topic order by open_time) as close_before from topic_candles)
group by all"""
