"""Market views for dashboards and risk reports. Inputs must have one row per candle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    isnotnull,
    lit,
    ln,
    max_by,
    min_by,
    percentile_approx,
    posexplode,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from candleworks.functions import intervals
from candleworks.functions.times import DAY, add_micros, utc_day
from candleworks.operators.bars import is_bucket_aligned
from candleworks.operators.skew import lookup_join
from candleworks.operators.subscriptions import DEFAULT_LIMIT, MAX_LIMIT
from candleworks.operators.timeline import Timeline, preceding_max, latest, total
from candleworks.schemas import CANDLE_KEY, PRICE_FIELDS, SERIES_KEY
from candleworks.storage import checkpoint


def get_latest_candles(candles: DataFrame, limits: DataFrame) -> DataFrame:
    """Return each series' latest candles ranked by ``recency``, up to its ``candle_limit`` in ``limits``.

    No valid limit exceeds ``MAX_LIMIT``. Filtering on that constant first lets every task discard older
    candles before the shuffle.
    """
    recency_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("open_time"))
    ranked = candles.withColumn("recency", row_number().over(recency_window)).where(
        col("recency") <= MAX_LIMIT
    )
    return (
        ranked.join(
            limits.select(*SERIES_KEY, "candle_limit"), list(SERIES_KEY), "left"
        )
        .where(col("recency") <= coalesce("candle_limit", lit(DEFAULT_LIMIT)))
        .drop("candle_limit")
    )


def daily_vwap(candles: DataFrame, interval_code: str = "1m") -> DataFrame:
    """Compute the volume-weighted average price since midnight UTC for each candle with positive volume."""
    traded = _filter_by_interval(candles, interval_code).where(
        (col("volume") > 0) & (col("quote_volume") > 0)
    )
    with_trade_day = traded.select(
        "symbol", "open_time", "close_price", "volume", "quote_volume"
    ).withColumn("trade_day", utc_day("open_time"))
    intraday_series = Timeline.of_candles(with_trade_day, ["symbol", "trade_day"])
    vwap = col("day_money") / col("day_volume")
    return intraday_series.running(
        day_volume=total("volume"), day_money=total("quote_volume")
    ).rows.select(
        "symbol",
        "open_time",
        "day_volume",
        vwap.alias("vwap"),
        try_divide("close_price", vwap).alias("close_to_vwap"),
    )


def asof_join_intervals(
    candles: DataFrame, fine: str = "1m", coarse: str = "1h"
) -> DataFrame:
    """Join each ``fine`` candle to its ``partner``: the symbol's latest completed ``coarse`` candle with a close.

    The as-of join merges both intervals into one timeline per symbol and forward-fills the coarse candles. These
    are ordered by their end time and sort before a fine candle with the same timestamp.
    """
    is_fine = col("interval_code") == fine
    is_valid_coarse = (col("interval_code") == coarse) & isnotnull("close_price")
    asof_time = when(is_fine, col("open_time")).otherwise(
        add_micros("open_time", _get_interval_length(coarse))
    )
    merged = candles.where(
        col("interval_code").isin(fine, coarse) & (is_fine | is_valid_coarse)
    ).select(
        "symbol",
        "open_time",
        "close_price",
        asof_time.alias("known_at"),
        is_fine.alias("is_fine"),
    )
    coarse_candle = when(~col("is_fine"), struct("open_time", "close_price"))
    filled = Timeline.of(
        checkpoint(merged), ["symbol"], ["known_at", "is_fine"]
    ).running(partner=latest(coarse_candle))
    return filled.rows.where("is_fine").drop("known_at", "is_fine")


def build_snapshot(candles: DataFrame) -> DataFrame:
    """Return each series' last price, with its range, volume and change over the 24 hours up to its last candle."""
    valid = checkpoint(
        candles.where(isnotnull("close_price")).select(
            *CANDLE_KEY, *PRICE_FIELDS, "volume"
        )
    )
    latest_times = valid.groupBy(*SERIES_KEY).agg(
        F.max("open_time").alias("last_open_time")
    )
    last_24h = lookup_join(valid, latest_times, SERIES_KEY).where(
        col("open_time") > add_micros("last_open_time", -DAY)
    )
    last_price = max_by("close_price", "open_time")
    first_open = min_by("open_price", "open_time")
    return last_24h.groupBy(*SERIES_KEY, "last_open_time").agg(
        last_price.alias("last_price"),
        count("*").alias("candles"),
        F.max("high_price").alias("day_high"),
        F.min("low_price").alias("day_low"),
        F.sum("volume").alias("day_volume"),
        when(first_open > 0, last_price / first_open - 1).alias("day_change"),
    )


def rank_top_movers(candles: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's ``top_n`` gainers and ``top_n`` losers, based on daily candles."""
    change = col("day_change")
    returns = (
        _filter_by_interval(candles, "1d")
        .where(is_bucket_aligned())
        .select(
            utc_day("open_time").alias("trade_day"),
            "symbol",
            _candle_return().alias("day_change"),
        )
        .where(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
    )
    rank_window = Window.partitionBy("trade_day", "side").orderBy(
        F.abs(change).desc(), "symbol"
    )
    ranked = returns.select(
        "trade_day",
        "side",
        row_number().over(rank_window).alias("place"),
        "symbol",
        change,
    )
    return ranked.where(col("place") <= top_n)


def max_drawdown(candles: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown, with its peak, trough and recovery times.

    A series is split into drawdown periods. Each starts just after a candle that reaches the running maximum and
    ends at the next one that does, which marks the recovery. The deepest period is returned, or the earliest on a tie.
    """
    close, peak = col("close_price"), col("peak")
    tiebreaker = (-unix_micros("open_time")).alias("earliness")
    series = Timeline.of_candles(
        candles.select(*CANDLE_KEY, close).where(close > 0)
    ).running(
        peak=preceding_max(struct(close, tiebreaker, "open_time")),
        touch=preceding_max(struct(close, "open_time")),
    )
    drawdown = 1 - close / greatest(close, peak["close_price"])
    drawdown_periods = series.rows.groupBy(*SERIES_KEY, col("touch")["open_time"]).agg(
        F.max(struct(drawdown.alias("depth"), tiebreaker, "open_time")).alias("trough"),
        F.min(peak["open_time"]).alias("peak_time"),
        F.min(when(close >= peak["close_price"], col("open_time"))).alias(
            "recovery_time"
        ),
    )
    worst_period = col("worst")
    has_drawdown = worst_period["trough"]["depth"] > 0
    return (
        drawdown_periods.groupBy(*SERIES_KEY)
        .agg(F.max(struct("trough", "peak_time", "recovery_time")).alias("worst"))
        .select(
            *SERIES_KEY,
            worst_period["trough"]["depth"].alias("max_drawdown"),
            when(has_drawdown, worst_period["peak_time"]).alias("peak_time"),
            when(has_drawdown, worst_period["trough"]["open_time"]).alias(
                "trough_time"
            ),
            when(has_drawdown, worst_period["recovery_time"]).alias("recovery_time"),
        )
    )


def log_returns(candles: DataFrame, interval_code: str) -> DataFrame:
    """Compute the ``log_return`` between candles exactly one interval apart, where both closes are positive."""
    close = col("close_price")
    is_current = col("role") == 0
    # Key each close by both its own open time and the next, so a single aggregation pairs consecutive closes.
    times = array(
        "open_time", add_micros("open_time", _get_interval_length(interval_code))
    )
    closes = (
        _filter_by_interval(candles, interval_code)
        .where(close > 0)
        .select("symbol", close, posexplode(times).alias("role", "time"))
    )
    log_return = ln(F.max(when(is_current, close)) / F.max(when(~is_current, close)))
    returns = closes.groupBy("symbol", col("time").alias("open_time")).agg(
        log_return.alias("log_return")
    )
    return returns.where(isnotnull("log_return"))


def daily_volatility(candles: DataFrame, interval_code: str = "1m") -> DataFrame:
    """Compute realised volatility per symbol and UTC day: the square root of the sum of squared log returns."""
    log_return = col("log_return")
    return (
        log_returns(candles, interval_code)
        .groupBy("symbol", utc_day("open_time").alias("trade_day"))
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def return_quantiles(
    candles: DataFrame,
    percentiles: tuple[int, ...] = (1, 5, 50, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of candle returns per interval, with a relative rank error of at most ``1 / accuracy``."""
    returns = candles.select("interval_code", _candle_return().alias("change")).dropna(
        subset="change"
    )
    quantiles = returns.groupBy("interval_code").agg(
        count("*").alias("candles"),
        lit(list(percentiles)).alias("percent"),
        percentile_approx(
            "change", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("estimate"),
    )
    exploded = quantiles.select(
        "interval_code", "candles", inline(arrays_zip("percent", "estimate"))
    )
    return exploded.select("interval_code", "percent", "candles", "estimate")


def _candle_return() -> Column:
    open_price = col("open_price")
    close_price = col("close_price")
    return when((open_price > 0) & (close_price > 0), close_price / open_price - 1)


def _filter_by_interval(candles: DataFrame, interval_code: str) -> DataFrame:
    intervals.validate_interval(interval_code)
    return candles.where(col("interval_code") == interval_code)


def _get_interval_length(interval_code: str) -> int:
    intervals.validate_interval(interval_code)
    if interval_code == intervals.MONTH:
        raise ValueError("months have no fixed length")
    return intervals.INTERVAL_MICROS[interval_code]
