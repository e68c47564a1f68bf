"""Gap detection, gap filling and data quality checks for candle series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from candleworks.functions.columns import with_column_no_pushdown
from candleworks.functions.intervals import bucket_close, bucket_index, bucket_start
from candleworks.functions.times import floor_div
from candleworks.operators.bars import is_bucket_aligned
from candleworks.operators.subscriptions import MAX_LIMIT
from candleworks.operators.timeline import Timeline, next_value
from candleworks.schemas import (
    AMOUNT_FIELDS,
    CANDLE_FIELDS,
    CANDLE_KEY,
    PRICE_FIELDS,
    SERIES_KEY,
)


def find_gaps(revisions: DataFrame, candles_per_fetch: int = MAX_LIMIT) -> DataFrame:
    """Return each run of missing buckets between two candles, with the number of exchange calls to backfill it."""
    candle_keys = revisions.select(*CANDLE_KEY).distinct().where(is_bucket_aligned())
    interval_code = col("interval_code")
    missing = col("missing")
    return (
        _with_gap_size(candle_keys)
        .where(missing > 0)
        .select(
            *SERIES_KEY,
            bucket_start(col("bucket") + 1, interval_code).alias("gap_start"),
            bucket_start(col("next_bucket"), interval_code).alias("gap_end"),
            missing,
            (floor_div(missing - 1, candles_per_fetch) + 1).alias("fetches"),
        )
    )


def fill_gaps(candles: DataFrame, max_gap_size: int = 100) -> DataFrame:
    """Forward-fill the close price, with zero volume, across gaps of at most ``max_gap_size`` buckets."""
    valid_candles = candles.where(
        isnotnull("close_price") & is_bucket_aligned()
    ).select(*CANDLE_KEY, "close_price", "volume")
    fill_count = when(col("missing") <= max_gap_size, col("missing")).otherwise(0)
    is_filled = col("step") > 0
    return (
        _with_gap_size(valid_candles)
        .withColumn("step", explode(sequence(lit(0), fill_count)))
        .select(
            *SERIES_KEY,
            bucket_start(col("bucket") + col("step"), col("interval_code")).alias(
                "open_time"
            ),
            "close_price",
            when(is_filled, 0.0).otherwise(col("volume")).alias("volume"),
            is_filled.alias("filled"),
        )
    )


def find_rule_violations(candles: DataFrame) -> DataFrame:
    """Return one row per candle and violated rule. A comparison that evaluates to null is not a violation."""
    violated_rules = array(
        *(
            when(is_violated, name)
            for name, is_violated in _build_quality_rules().items()
        )
    )
    with_bucket = with_column_no_pushdown(
        candles, "bucket", bucket_index("open_time", col("interval_code"))
    )
    exploded = with_bucket.select(
        *CANDLE_KEY, explode(violated_rules).alias("rule_name"), "revision"
    )
    return exploded.where(isnotnull("rule_name"))


def _build_quality_rules() -> dict[str, Column]:
    interval_code = col("interval_code")
    bucket = col("bucket")
    return {
        "missing_field": greatest(*map(isnull, CANDLE_FIELDS)),
        "price_not_positive": least(*PRICE_FIELDS) <= 0,
        "price_order": (col("low_price") > least(*PRICE_FIELDS))
        | (col("high_price") < greatest(*PRICE_FIELDS)),
        "negative_amount": least(*AMOUNT_FIELDS) < 0,
        "taker_above_volume": col("taker_buy_base") > col("volume"),
        "off_grid": ~col("open_time").eqNullSafe(bucket_start(bucket, interval_code)),
        "wrong_close_time": col("close_time") != bucket_close(bucket, interval_code),
    }


def _with_gap_size(candles: DataFrame) -> DataFrame:
    """Add each candle's ``bucket``, the next candle's ``next_bucket`` and the count of ``missing`` buckets between."""
    with_bucket = candles.withColumn(
        "bucket", bucket_index("open_time", col("interval_code"))
    )
    with_next_bucket = (
        Timeline.of_candles(with_bucket).running(next_bucket=next_value("bucket")).rows
    )
    return with_next_bucket.withColumn(
        "missing", col("next_bucket") - col("bucket") - 1
    )
