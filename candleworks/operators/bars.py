"""Aggregation of trades into candles, and resampling of candles to coarser intervals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    try_sum,
    unix_micros,
    when,
)

from candleworks.functions import intervals
from candleworks.functions.columns import map_lookup
from candleworks.functions.times import DAY, MILLISECOND, MINUTE, floor_time
from candleworks.schemas import AMOUNT_FIELDS, CANDLE_FIELDS, SERIES_KEY


def is_valid_tick() -> Column:
    """Return whether a tick has a non-null price and quantity. Zeros and outlier prices count as valid."""
    return isnotnull("price") & isnotnull("qty")


def tick_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute a candle's nine price and amount fields from its ticks."""
    sort_key = struct("traded_at", "trade_id")
    notional = col("price") * col("qty")
    is_taker_buy = col("taker_buy")
    return [
        min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        max_by("price", sort_key).alias("close_price"),
        F.sum("qty").alias("volume"),
        F.sum(notional).alias("quote_volume"),
        count("*").alias("trades"),
        F.sum(when(is_taker_buy, col("qty")).otherwise(0.0)).alias("taker_buy_base"),
        F.sum(when(is_taker_buy, notional).otherwise(0.0)).alias("taker_buy_quote"),
    ]


def aggregate_ticks_to_bars(
    ticks: DataFrame, interval_codes: Sequence[str] = intervals.INTERVAL_CODES
) -> DataFrame:
    """Deduplicate ticks and aggregate them into candles for each given interval.

    Ticks are aggregated only into one-minute bars. These are repartitioned by symbol and day, so partial
    aggregation does most of the work for the other intervals before the final shuffle.
    """
    for code in interval_codes:
        intervals.validate_interval(code)
    valid_ticks = ticks.where(is_valid_tick()).select(
        "trade_id", "symbol", "traded_at", "price", "qty", "taker_buy"
    )
    minute_bars = (
        valid_ticks.distinct()
        .groupBy("symbol", floor_time("traded_at", MINUTE).alias("open_time"))
        .agg(*tick_aggregates())
        .repartition("symbol", floor_time("open_time", DAY))
        .withColumn("interval_code", explode(lit(sorted(set(interval_codes)))))
    )
    return _roll_up(minute_bars, SERIES_KEY).select(*SERIES_KEY, *CANDLE_FIELDS)


def resample(
    candles: DataFrame, targets_by_source: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Resample candles from each source interval to its target intervals.

    Candles that are not bucket-aligned are dropped. ``complete`` is true when no source candle is missing.
    """
    for source, targets in targets_by_source.items():
        for target in targets:
            if not intervals.is_nested_interval(source, target):
                raise ValueError(f"{source} candles do not nest in {target} candles")
    source = col("source_code")
    targets = map_lookup(
        source,
        {code: sorted(set(targets)) for code, targets in targets_by_source.items()},
    )
    aligned = candles.where(
        col("interval_code").isin(*targets_by_source) & is_bucket_aligned()
    )
    exploded = aligned.withColumnRenamed("interval_code", "source_code").withColumn(
        "interval_code", explode(targets)
    )
    duration = unix_micros("close_time") + MILLISECOND - unix_micros("open_time")
    keys = ("symbol", "source_code", "interval_code")
    return _roll_up(exploded, keys).select(
        *keys,
        *CANDLE_FIELDS,
        "source_candles",
        (col("source_candles") * intervals.nominal_duration(source) == duration).alias(
            "complete"
        ),
    )


def is_bucket_aligned() -> Column:
    """Return whether ``open_time`` is the start of an ``interval_code`` bucket, or null for an unknown code."""
    code = col("interval_code")
    return col("open_time") == intervals.bucket_start(
        intervals.bucket_index("open_time", code), code
    )


def _roll_up(candles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate finer candles into the buckets of their target ``interval_code``, ignoring null fields."""
    code = col("interval_code")
    bucket = col("bucket")

    def open_time_if_not_null(name: str) -> Column:
        return when(isnotnull(name), col("open_time"))

    aggregated = candles.groupBy(
        *keys, intervals.bucket_index("open_time", code).alias("bucket")
    ).agg(
        min_by("open_price", open_time_if_not_null("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", open_time_if_not_null("close_price")).alias(
            "close_price"
        ),
        *(try_sum(name).alias(name) for name in AMOUNT_FIELDS),
        count("*").alias("source_candles"),
    )
    return aggregated.withColumns(
        {
            "open_time": intervals.bucket_start(bucket, code),
            "close_time": intervals.bucket_close(bucket, code),
        }
    )
