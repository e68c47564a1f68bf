"""Per-series backtesting of a trading strategy. The input must have one row per candle."""

import math

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, isnotnull, lag, ln, when

from candleworks.operators.timeline import (
    Timeline,
    next_value,
    position,
    previous_value,
    total,
)
from candleworks.schemas import CANDLE_KEY, SERIES_KEY


def backtest_breakout(
    candles: DataFrame,
    entry_period: int = 20,
    exit_period: int = 10,
    fee: float = 0.001,
) -> DataFrame:
    """Return each trade of a channel breakout strategy: its entry, exit and resulting ``capital`` (initially 1).

    The strategy buys when a close is above the previous ``entry_period`` closes and sells when it is below the
    previous ``exit_period`` closes. Orders fill at the next open and pay a proportional ``fee``. The signals are
    mutually exclusive, so the position depends only on the latest one and no sequential simulation is needed.
    """
    if min(entry_period, exit_period) < 1 or not 0 <= fee < 1:
        raise ValueError(
            "both channels need at least 1 candle, and the fee is a share below 1"
        )
    lookback = max(entry_period, exit_period) + 1

    def build_signal_column(window: WindowSpec) -> dict[str, Column]:
        previous_close = lag("close_price").over(window)
        buy = previous_close > F.max("close_price").over(
            window.rowsBetween(-entry_period - 1, -2)
        )
        sell = previous_close < F.min("close_price").over(
            window.rowsBetween(-exit_period - 1, -2)
        )
        has_history = lag("close_price", lookback).over(window).isNotNull()
        return {"buys": when(has_history & (buy | sell), buy)}

    valid_candles = candles.where((col("open_price") > 0) & (col("close_price") > 0))
    series = Timeline.of_candles(
        valid_candles.select(*CANDLE_KEY, "open_price", "close_price")
    )
    orders = Timeline.of_candles(
        series.trailing(lookback, build_signal_column).rows.where(isnotnull("buys"))
    )
    fills = orders.running(holding=previous_value("buys")).where(
        col("buys") != col("holding").eqNullSafe(True)
    )
    trades = fills.running(
        exit_time=next_value("open_time"), exit_price=next_value("open_price")
    ).where("buys")
    log_return = ln("exit_price") - ln("open_price") + 2 * math.log1p(-fee)
    return trades.running(trade_no=position(), growth=total(log_return)).rows.select(
        *SERIES_KEY,
        "trade_no",
        col("open_time").alias("entry_time"),
        col("open_price").alias("entry_price"),
        "exit_time",
        "exit_price",
        when(isnotnull("exit_time"), exp("growth")).alias("capital"),
    )
