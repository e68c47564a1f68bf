"""DuckDB reference SQL for the candle queries."""

from candleworks.plans.shared_sql import (
    SERIES_WINDOW,
    INTERVAL_CODES,
    CURRENT_CANDLES,
    FIELDS,
    TICK_AGGREGATES,
    ON_TIME_CANDLES,
    VALID_SUBSCRIPTIONS,
    bucket,
    step,
    utc,
)
from candleworks.schemas import AMOUNT_FIELDS, CANDLE_FIELDS, PRICE_FIELDS

_IS_BUCKET_ALIGNED = f"open_time = {bucket('open_time')}"
_MISSING_BUCKETS = f"""(if(interval_code = '1M', date_diff('month', {utc("open_time")}, {utc("next_time")}),
    (epoch(next_time) - epoch(open_time)) / epoch({step()})) - 1)::bigint"""


def _any_column_matches(predicate_template: str, columns: tuple[str, ...]) -> str:
    return " or ".join(predicate_template.format(column) for column in columns)


LATEST_REVISION = f"with {CURRENT_CANDLES} from candles"

LATEST_CANDLES = f"""
with {CURRENT_CANDLES}, {VALID_SUBSCRIPTIONS}
select symbol, interval_code, open_time, (row_number() over ({SERIES_WINDOW} desc))::int as recency,
    close_price, volume
from candles left join started using (symbol, interval_code)
qualify recency <= coalesce(candle_limit, 100)"""

OHLCV_BARS = f"""
with ticks as (
    select *, unnest([{INTERVAL_CODES}]) as interval_code
    from (select distinct * from trade_ticks where price is not null and qty is not null)),
placed as (
    select *, {bucket("traded_at")} as open_time,
        {bucket("traded_at", later=1)} - interval 1 millisecond as close_time
    from ticks)
select symbol, interval_code, open_time, {TICK_AGGREGATES} from placed group by all"""

CANDLE_RESAMPLE = f"""
with {CURRENT_CANDLES},
targets(source_code, target) as (
    values ('1m', '5m'), ('1m', '1h'), ('1h', '4h'), ('1h', '1d'), ('1d', '3d'), ('1d', '1w'), ('1d', '1M')),
placed as (
    select * rename (open_time as source_time), {bucket("open_time", "target")} as starts,
        {bucket("open_time", "target", 1)} as ends
    from candles join targets on interval_code = source_code where {_IS_BUCKET_ALIGNED})
select symbol, source_code, target as interval_code, starts as open_time,
    arg_min(open_price, source_time) as open_price, max(high_price) as high_price, min(low_price) as low_price,
    arg_max(close_price, source_time) as close_price, sum(volume) as volume,
    ends - interval 1 millisecond as close_time, sum(quote_volume) as quote_volume,
    sum(trades)::bigint as trades, sum(taker_buy_base) as taker_buy_base,
    sum(taker_buy_quote) as taker_buy_quote, count(*) as source_candles,
    count(*) = (epoch(ends) - epoch(starts)) / epoch({step("source_code")}) as complete
from placed group by symbol, source_code, target, starts, ends"""

LATE_CANDLE_BACKFILL = f"""
with {CURRENT_CANDLES}, {ON_TIME_CANDLES}
select c.*, t.revision as live_revision, if(t.revision is null, 'insert', 'update') as change_kind
from candles c left join timely t using (symbol, interval_code, open_time)
where c.interval_code in ({INTERVAL_CODES}) and c.revision is distinct from t.revision"""

CANDLE_GAPS = f"""
with present as (select distinct symbol, interval_code, open_time from candle_revisions where {_IS_BUCKET_ALIGNED}),
paired as (select *, lead(open_time) over ({SERIES_WINDOW}) as next_time from present)
select symbol, interval_code, {bucket("open_time", later=1)} as gap_start, next_time as gap_end,
    {_MISSING_BUCKETS} as missing, ceil(missing / 1000)::bigint as fetches
from paired where missing > 0"""

CANDLE_GAP_FILL = f"""
with {CURRENT_CANDLES},
paired as (
    select *, lead(open_time) over ({SERIES_WINDOW}) as next_time
    from candles where close_price is not null and {_IS_BUCKET_ALIGNED}),
holes as (select *, unnest(generate_series(1, {_MISSING_BUCKETS})) as hole from paired where {_MISSING_BUCKETS} <= 100)
select symbol, interval_code, open_time, close_price, volume, false as filled from paired
union all
select symbol, interval_code, {bucket("open_time", later="hole")}, close_price, 0, true from holes"""

CANDLE_QUALITY_AUDIT = f"""
with {CURRENT_CANDLES},
checked as (
    select symbol, interval_code, open_time, unnest([
        if({_any_column_matches("{} is null", CANDLE_FIELDS)}, 'missing_field', null),
        if({_any_column_matches("{} <= 0", PRICE_FIELDS)}, 'price_not_positive', null),
        if({_any_column_matches("low_price > {0} or high_price < {0}", PRICE_FIELDS)}, 'price_order', null),
        if({_any_column_matches("{} < 0", AMOUNT_FIELDS)}, 'negative_amount', null),
        if(taker_buy_base > volume, 'taker_above_volume', null),
        if({_IS_BUCKET_ALIGNED}, null, 'off_grid'),
        if(close_time <> {bucket("open_time", later=1)} - interval 1 millisecond, 'wrong_close_time', null)
    ]) as rule_name, revision
    from candles)
from checked where rule_name is not null"""

REVISION_STATS = f"""
with copies as (
    select *, exists (
        from candle_revisions newer
        where newer.symbol = c.symbol and newer.interval_code = c.interval_code
            and newer.open_time = c.open_time and newer.revision > c.revision
            and newer.received_at < c.received_at) as was_overtaken
    from candle_revisions c),
candles as (
    select symbol, interval_code, open_time, count(*) as n, count(distinct ({FIELDS})) as variants,
        count(*) filter (was_overtaken) as overtaken
    from copies group by all)
select symbol, interval_code, sum(n)::bigint as copies, sum(if(open_time is null, n, 0))::bigint as unkeyed,
    count(open_time) as candles, count(open_time) filter (variants > 1) as changed,
    sum(overtaken)::bigint as overtaken, max(if(open_time is null, 0, n)) as most_copies
from candles group by all"""
