"""Technical indicators smoothed over a series' full history. Inputs must have one row per candle.

The relative strength index (RSI) and the average true range (ATR) follow J. W. Wilder, *New Concepts in Technical
Trading Systems* (1978).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from candleworks.operators.smoothing import (
    POSITION_COL,
    Smoother,
    exponential_average,
    smooth,
    wilder_average,
)
from candleworks.operators.timeline import Timeline, position, previous_value, total
from candleworks.schemas import CANDLE_KEY, SERIES_KEY

DEFAULT_PERIOD = 14

# State needed to resume a series' RSI calculation from a given candle.
RSI_STATE_SCHEMA = (
    "struct<closes: bigint, last_close: double, gain: double, loss: double>"
)


def rsi(
    candles: DataFrame, period: int = DEFAULT_PERIOD, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute the RSI for each candle with a close. The first ``period`` values of each series are null."""
    closes = candles.select(*keys, "open_time", "close_price").dropna(
        subset="close_price"
    )
    series = Timeline.of_candles(closes, keys).with_columns(
        rsi_state=lit(None).cast(RSI_STATE_SCHEMA)
    )
    return compute_incremental_rsi(series, period).drop("rsi_state")


def compute_incremental_rsi(
    series: Timeline, period: int = DEFAULT_PERIOD
) -> DataFrame:
    """Add ``rsi`` and populate ``rsi_state`` so that a later call can resume from any output row.

    The first row of a series may hold the ``rsi_state`` from an earlier call, which summarises the history up to
    and including that row. Rows with a null close leave the state unchanged and have a null ``rsi``.
    """
    saved_state = col("rsi_state")
    close = coalesce(saved_state["last_close"], "close_price")
    close_count = coalesce(saved_state["closes"], isnotnull("close_price").cast("long"))
    numbered = series.running(
        **{POSITION_COL: total(close_count)}, close_before=previous_value(close)
    ).rows

    def build_smoother(name: str, delta: Column) -> Smoother:
        wilder = wilder_average(greatest(delta, lit(0.0)), period, ready_at=period + 1)
        return Smoother(coalesce(saved_state[name], wilder.impulse), wilder.decay)

    change = col("close_price") - col("close_before")
    smoothed = smooth(
        numbered,
        series.keys,
        {
            "gain": build_smoother("gain", change),
            "loss": build_smoother("loss", -change),
        },
    )
    rsi_value = coalesce(100 * try_divide("gain", col("gain") + col("loss")), lit(50.0))
    new_state = struct(
        col(POSITION_COL).alias("closes"),
        coalesce(close, "close_before").alias("last_close"),
        "gain",
        "loss",
    )
    has_rsi = isnotnull("close_price") & (col(POSITION_COL) > period)
    result = smoothed.withColumns(
        {"rsi_state": new_state, "rsi": when(has_rsi, rsi_value)}
    )
    return result.drop(POSITION_COL, "close_before", "gain", "loss")


def macd(
    candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and the signal line.

    Smoothing is applied to the difference between the close and each EMA. This depends only on price changes,
    so it avoids precision loss at high price levels and is exactly zero for a constant series.
    """
    close = col("close_price")

    def build_lag_smoother(span: int) -> Smoother:
        decay = exponential_average(close, span).decay
        return Smoother(decay * (close - col("close_before")), decay)

    numbered = _with_previous_close(
        candles.select(*CANDLE_KEY, "close_price").dropna(subset="close_price")
    )
    lags = smooth(
        numbered,
        SERIES_KEY,
        {"fast_lag": build_lag_smoother(fast), "slow_lag": build_lag_smoother(slow)},
    )
    indicators = lags.select(
        *CANDLE_KEY,
        POSITION_COL,
        (close - col("fast_lag")).alias("ema_fast"),
        (close - col("slow_lag")).alias("ema_slow"),
        (col("slow_lag") - col("fast_lag")).alias("macd"),
    )
    signal_line = exponential_average(col("macd"), signal)
    return smooth(indicators, SERIES_KEY, {"signal_line": signal_line}).drop(
        POSITION_COL
    )


def average_true_range(candles: DataFrame, period: int = DEFAULT_PERIOD) -> DataFrame:
    """Compute each candle's true range, which includes any gap from the previous close, and its Wilder average."""
    high = col("high_price")
    low = col("low_price")
    prev_close = col("close_before")
    valid = candles.where((high >= low) & isnotnull("close_price")).select(
        *CANDLE_KEY, high, low, "close_price"
    )
    true_range = greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close))
    true_ranges = _with_previous_close(valid).select(
        *CANDLE_KEY, POSITION_COL, true_range.alias("true_range")
    )
    smoothed = smooth(
        true_ranges,
        SERIES_KEY,
        {"atr": wilder_average(col("true_range"), period, ready_at=period)},
    )
    return smoothed.withColumn(
        "atr", when(col(POSITION_COL) >= period, col("atr"))
    ).drop(POSITION_COL)


def _with_previous_close(candles: DataFrame) -> DataFrame:
    series = Timeline.of_candles(candles)
    return series.running(
        **{POSITION_COL: position()}, close_before=previous_value("close_price")
    ).rows
