"""DuckDB reference SQL for the market queries."""

from candleworks.plans.shared_sql import SERIES_WINDOW, CURRENT_CANDLES, utc


def _log_returns_ctes(interval_code: str, duration: str) -> str:
    return f"""
{CURRENT_CANDLES},
closes as (from candles where interval_code = '{interval_code}' and close_price > 0),
moves as (
    select c.symbol, c.open_time, ln(c.close_price / b.close_price) as move
    from closes c join closes b on b.symbol = c.symbol and b.open_time + interval {duration} = c.open_time)"""


_CORRELATIONS = f"""
{_log_returns_ctes("1h", "1 hour")},
pairs as (
    select a.symbol, b.symbol as peer, count(*) as shared_hours, corr(a.move, b.move) as correlation
    from moves a join moves b on a.open_time = b.open_time and a.symbol <> b.symbol
    group by all having shared_hours >= 20 and min(a.move) < max(a.move) and min(b.move) < max(b.move))"""

DAILY_VWAP = f"""
with {CURRENT_CANDLES}
select symbol, open_time, sum(volume) over today as day_volume, sum(quote_volume) over today / day_volume as vwap,
    close_price / vwap as close_to_vwap
from candles where interval_code = '1m' and volume > 0 and quote_volume > 0
window today as (partition by symbol, {utc("open_time")}::date order by open_time)"""

MULTI_INTERVAL_ASOF = f"""
with {CURRENT_CANDLES}
select m.symbol, m.open_time, m.close_price, h.open_time as hour_open_time, h.close_price as hour_close
from (from candles where interval_code = '1m') m
asof left join (from candles where interval_code = '1h' and close_price is not null) h
    on m.symbol = h.symbol and m.open_time >= h.open_time + interval 1 hour"""

MARKET_SNAPSHOT = f"""
with {CURRENT_CANDLES},
last_day as (
    from candles where close_price is not null
    qualify open_time + interval 24 hour > max(open_time) over (partition by symbol, interval_code))
select symbol, interval_code, max(open_time) as last_open_time, arg_max(close_price, open_time) as last_price,
    count(*) as candles, max(high_price) as day_high, min(low_price) as day_low, sum(volume) as day_volume,
    last_price / first(if(open_price > 0, open_price, null) order by open_time) - 1 as day_change
from last_day group by symbol, interval_code"""

TOP_MOVERS = f"""
with {CURRENT_CANDLES},
changes as (
    select symbol, {utc("open_time")}::date as trade_day, close_price / open_price - 1 as day_change
    from candles
    where interval_code = '1d' and {utc("open_time")} = trade_day and open_price > 0 and close_price > 0)
select trade_day, if(day_change > 0, 'gainer', 'loser') as side,
    (row_number() over (partition by trade_day, side order by abs(day_change) desc, symbol))::int as place,
    symbol, day_change
from changes where day_change <> 0 qualify place <= 5"""

MAX_DRAWDOWN = f"""
with {CURRENT_CANDLES},
falls as (
    select *, max(close_price) over ({SERIES_WINDOW}) as peak, 1 - close_price / peak as depth
    from candles where close_price > 0),
worst as (
    select symbol, interval_code, depth, peak, if(depth > 0, open_time, null) as trough_time from falls
    qualify row_number() over (partition by symbol, interval_code order by depth desc, open_time) = 1)
select symbol, interval_code, w.depth as max_drawdown,
    min(open_time) filter (close_price = w.peak and open_time < trough_time) as peak_time, trough_time,
    min(open_time) filter (close_price >= w.peak and open_time > trough_time) as recovery_time
from worst w join falls using (symbol, interval_code) group by all"""

DAILY_VOLATILITY = f"""
with {_log_returns_ctes("1m", "1 minute")}
select symbol, {utc("open_time")}::date as trade_day, count(*) as return_count,
    sqrt(sum(move * move)) as volatility, max(abs(move)) as largest_move
from moves group by all"""

RETURN_CORRELATION = f"""
with {_CORRELATIONS}
select symbol, peer,
    (row_number() over (partition by symbol order by (correlation * 1e12)::bigint desc, peer))::int as place,
    shared_hours, correlation
from pairs qualify place <= 5"""

CORRELATED_GROUPS = f"""
with recursive {_CORRELATIONS},
reached(symbol, other) as (
    select distinct symbol, symbol from moves
    union
    select r.symbol, peer from reached r join pairs p on p.symbol = other and correlation >= 0.8)
select symbol, min(other) as group_name, count(*) as group_size from reached group by symbol"""

STRATEGY_BACKTEST = f"""
with recursive {CURRENT_CANDLES},
closes as materialized (
    select symbol, interval_code, row_number() over series as n, lead(open_time) over series as next_time,
        lead(open_price) over series as next_open,
        close_price > max(close_price) over ({SERIES_WINDOW} rows between 20 preceding and 1 preceding) as above,
        close_price < min(close_price) over ({SERIES_WINDOW} rows between 10 preceding and 1 preceding) as below
    from candles where open_price > 0 and close_price > 0 window series as ({SERIES_WINDOW})),
fills(symbol, interval_code, fill_no, n, fill_time, price) as (
    select distinct symbol, interval_code, 0, 20::bigint, null::timestamptz, null::double from closes
    union all
    select symbol, interval_code, fill_no + 1, min(c.n), arg_min(next_time, c.n), arg_min(next_open, c.n)
    from fills f join closes c using (symbol, interval_code)
    where c.n > f.n and next_time is not null and if(fill_no % 2 = 0, above, below) group by all)
select buy.symbol, buy.interval_code, ((buy.fill_no + 1) // 2)::bigint as trade_no, buy.fill_time as entry_time,
    buy.price as entry_price, sale.fill_time as exit_time, sale.price as exit_price,
    if(sale.price is null, null, product(sale.price / buy.price * 0.999 * 0.999) over (
        partition by buy.symbol, buy.interval_code order by buy.fill_no)) as capital
from fills buy left join fills sale
    on (sale.symbol, sale.interval_code, sale.fill_no) = (buy.symbol, buy.interval_code, buy.fill_no + 1)
where buy.fill_no % 2 = 1"""
