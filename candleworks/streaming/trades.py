"""Streaming jobs over trade ticks, which may be duplicated or arrive late."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)

from candleworks.functions.times import MILLISECOND, MINUTE, floor_time, add_micros
from candleworks.operators.bars import tick_aggregates, is_valid_tick
from candleworks.operators.skew import lookup_join
from candleworks.schemas import CANDLE_SCHEMA, TRADE_TICKS_SCHEMA
from candleworks.streaming.deadlines import DeadlineJob, DeadlinePredicate

_UNUSABLE = "unusable"


@dataclass
class TradeJob(DeadlineJob):
    """Base job that deduplicates trades and allows ``wait_minutes`` for late arrivals."""

    input_schema = held_schema = TRADE_TICKS_SCHEMA

    wait_minutes: int = 2

    @property
    def wait(self) -> int:
        return self.wait_minutes * MINUTE

    def hold(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return state_df.unionByName(batch_df).distinct()

    def minute_deadline(self, time_col: str) -> Column:
        """Return the end of the minute containing ``time_col``, plus the allowed lateness."""
        return add_micros(floor_time(time_col, MINUTE), MINUTE + self.wait)


@dataclass
class TradeCandleJob(TradeJob):
    """Appends one-minute candles per symbol. Ticks without a price or quantity are rejected as ``unusable``."""

    name = "live-bars"

    def __post_init__(self):
        self.bars = self.batch_folder("bars", f"symbol string, {CANDLE_SCHEMA}")

    def dated(self, ticks: DataFrame) -> DataFrame:
        reason = when(~is_valid_tick(), _UNUSABLE)
        return ticks.withColumns(
            {"deadline": self.minute_deadline("traded_at"), "reason": reason}
        )

    def emit(self, state_df: DataFrame, is_due: DeadlinePredicate, token: str) -> None:
        by_minute = state_df.where(is_due("deadline")).groupBy(
            "symbol", floor_time("traded_at", MINUTE).alias("open_time")
        )
        close_time = add_micros("open_time", MINUTE - MILLISECOND)
        self.bars.append(
            by_minute.agg(*tick_aggregates()).withColumn("close_time", close_time),
            token,
        )


@dataclass
class SlidingAverageJob(TradeJob):
    """Appends the average price and VWAP per symbol over windows that slide by one minute.

    A tick is included in all of its windows or in none. Ticks without a positive price and quantity are ``unusable``.
    """

    name = "sliding-average"

    window_minutes: int = 5

    def __post_init__(self):
        self.windows = self.batch_folder(
            "windows",
            "symbol string, window_start timestamp, ticks bigint, average double, vwap double",
        )

    def dated(self, ticks: DataFrame) -> DataFrame:
        is_valid = ((col("price") > 0) & (col("qty") > 0)).eqNullSafe(True)
        reason = when(~is_valid, _UNUSABLE).when(
            col("received_at") > add_micros("traded_at", self.wait), "late"
        )
        return ticks.withColumns(
            {"deadline": self.minute_deadline("traded_at"), "reason": reason}
        )

    def held_until(self) -> Column:
        return add_micros("deadline", (self.window_minutes - 1) * MINUTE)

    def emit(self, state_df: DataFrame, is_due: DeadlinePredicate, token: str) -> None:
        measures = {
            "ticks": lit(1),
            "prices": col("price"),
            "money": expr("price * qty"),
            "qty": col("qty"),
        }
        minute_totals = state_df.groupBy(
            "symbol", floor_time("traded_at", MINUTE).alias("minute")
        ).agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        window_starts = array(
            *(
                add_micros("minute", -offset * MINUTE)
                for offset in range(self.window_minutes)
            )
        )
        window_totals = (
            minute_totals.withColumn("window_start", explode(window_starts))
            .where(
                is_due(
                    add_micros("window_start", self.window_minutes * MINUTE + self.wait)
                )
            )
            .groupBy("symbol", "window_start")
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
        averages = {
            "average": col("prices") / col("ticks"),
            "vwap": col("money") / col("qty"),
        }
        self.windows.append(window_totals.withColumns(averages), token)


@dataclass
class TradeRangeCheckJob(TradeJob):
    """Classifies each trade as below, inside or above the price range of its published one-minute candle.

    Reads the tick and candle revision streams. A plain stream-stream join would emit a row for every revision
    of a candle. Instead, each minute's ticks and latest closed candle revision are buffered until both streams
    pass their shared deadline, then released and joined in a single batch. Ticks with no matching candle
    range are available through ``unchecked``.
    """

    name = "trade-check"
    held_schema = (
        "symbol string, open_time timestamp, trade_id bigint, price double, revision bigint, low_price double, "
        "high_price double"
    )
    input_schema = f"{held_schema}, received_at timestamp"

    def __post_init__(self):
        self._placed = self.batch_folder(
            "placed",
            "trade_id bigint, symbol string, open_time timestamp, price double, low_price double, "
            "high_price double, placement string",
        )

    def checked(self) -> DataFrame:
        return self._placed.read().where(isnotnull("placement"))

    def unchecked(self) -> DataFrame:
        return (
            self._placed.read()
            .where(isnull("placement"))
            .select("trade_id", "symbol", "open_time", "price")
        )

    def dated(self, ticks: DataFrame, revisions: DataFrame) -> DataFrame:
        minute = floor_time("traded_at", MINUTE)
        reason = when(isnull("price"), _UNUSABLE)
        trades = ticks.select(
            "symbol",
            minute.alias("open_time"),
            "received_at",
            "trade_id",
            "price",
            reason.alias("reason"),
        )
        closed_candles = revisions.where(
            (col("interval_code") == "1m")
            & (col("received_at") >= add_micros("open_time", MINUTE))
        ).select(
            "symbol", "open_time", "received_at", "revision", "low_price", "high_price"
        )
        combined = trades.unionByName(closed_candles, allowMissingColumns=True)
        return combined.withColumn("deadline", self.minute_deadline("open_time"))

    def hold(self, state_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        combined = state_df.unionByName(batch_df.drop("received_at"))
        return combined.groupBy("symbol", "open_time", "trade_id", "deadline").agg(
            F.max("price").alias("price"),
            *(
                max_by(name, "revision").alias(name)
                for name in ("revision", "low_price", "high_price")
            ),
        )

    def emit(self, state_df: DataFrame, is_due: DeadlinePredicate, token: str) -> None:
        due_rows = state_df.where(is_due("deadline"))
        price = col("price")
        trades = due_rows.where(isnotnull("trade_id")).drop("low_price", "high_price")
        price_ranges = due_rows.select(
            "symbol", "open_time", "low_price", "high_price"
        ).dropna()
        placement = (
            when(price < col("low_price"), "below")
            .when(price > col("high_price"), "above")
            .when(isnotnull("low_price"), "inside")
        )
        joined = lookup_join(trades, price_ranges, ["symbol", "open_time"], "left")
        self._placed.append(joined.withColumn("placement", placement), token)
