"""Per-series multivariate anomaly detection on candle return, range and volume."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from candleworks.operators.skew import lookup_join
from candleworks.operators.timeline import Timeline, previous_value
from candleworks.schemas import CANDLE_KEY, PRICE_FIELDS, SERIES_KEY
from candleworks.storage import checkpoint

FEATURES = ("price_move", "price_range", "log_volume")

# Mahalanobis distance thresholds for excluding a candle from the second fit and for flagging it as anomalous.
TRIM_DISTANCE = 4.0
FLAG_DISTANCE = 6.0

# Added to every variance so that a constant series still has finite scores.
_VARIANCE_FLOOR = 1e-12


def score_anomalies(
    candles: DataFrame, min_candles: int = 20, flag_distance: float = FLAG_DISTANCE
) -> DataFrame:
    """Return each candle's ``score``, its failed validation rule (``fault``), if any, and an ``anomalous`` flag.

    The score is the Mahalanobis distance from the series' baseline over three features: log return since the last
    valid close, log high/low ratio and log volume. A wide range on low volume can therefore be anomalous even if
    neither is unusual alone. Null features, such as the log volume of a zero-volume candle, contribute nothing.

    Baselines are fitted on valid candles with positive volume, then refitted without the first fit's outliers,
    because a few extreme prices would otherwise mask smaller anomalies. A series with fewer than ``min_candles``
    such candles falls back to the pooled baseline of its interval.
    """
    close = col("close_price")
    is_valid = isnull("fault")
    validated = candles.select(
        *CANDLE_KEY, *PRICE_FIELDS, "volume", _invalid_reason().alias("fault")
    )
    lagged = (
        Timeline.of_candles(validated)
        .running(close_before=previous_value(when(is_valid, close)))
        .rows
    )
    features = checkpoint(
        lagged.select(
            *CANDLE_KEY,
            (ln(close) - ln(coalesce("close_before", "open_price"))).alias(
                "price_move"
            ),
            (ln("high_price") - ln("low_price")).alias("price_range"),
            ln("volume").alias("log_volume"),
            "fault",
        )
    )
    train = features.where(is_valid & isnotnull("log_volume"))
    inliers = checkpoint(
        _with_mahalanobis_distance(train, train, min_candles).where(
            col("score") <= TRIM_DISTANCE
        )
    )
    scored = _with_mahalanobis_distance(features, inliers, min_candles)
    return scored.withColumn("anomalous", ~is_valid | (col("score") > flag_distance))


def _invalid_reason() -> Column:
    low = col("low_price")
    high = col("high_price")
    volume = col("volume")
    open_close_cols = "open_price", "close_price"
    return (
        when(least(*PRICE_FIELDS) <= 0, "price_not_positive")
        .when(volume < 0, "negative_volume")
        .when(high < low, "high_below_low")
        .when(
            (least(*open_close_cols) < low) | (greatest(*open_close_cols) > high),
            "outside_range",
        )
        .when(col("taker_buy_base") > volume, "taker_above_volume")
        .when(greatest(*map(isnull, (*PRICE_FIELDS, "volume"))), "missing_field")
    )


def _with_mahalanobis_distance(
    df: DataFrame, train: DataFrame, min_candles: int
) -> DataFrame:
    """Add each row's Mahalanobis distance, using the mean and covariance of its series or interval in ``train``."""
    indexes = range(len(FEATURES))
    stats = struct(
        *(avg(FEATURES[i]).alias(f"mean_{i}") for i in indexes),
        *(
            (covar_pop(FEATURES[i], FEATURES[j]) + (i == j) * _VARIANCE_FLOOR).alias(
                f"cov_{i}{j}"
            )
            for i, j in combinations_with_replacement(indexes, 2)
        ),
    )
    series_stats = train.groupBy(*SERIES_KEY).agg(
        when(count("*") >= min_candles, stats).alias("own")
    )
    pooled_stats = train.groupBy("interval_code").agg(stats.alias("pooled"))
    joined = lookup_join(
        lookup_join(df, series_stats, SERIES_KEY, "left"),
        pooled_stats,
        ["interval_code"],
        "left",
    )
    with_stats = joined.select(
        *df.columns, inline_outer(array(coalesce("own", "pooled")))
    )

    # Regress each feature out of the later ones in turn, leaving uncorrelated residuals.
    residual = {i: col(FEATURES[i]) - col(f"mean_{i}") for i in indexes}
    covariance = {
        (i, j): col(f"cov_{i}{j}") for i, j in combinations_with_replacement(indexes, 2)
    }
    squared_distance = lit(0.0)
    for i in indexes:
        variance = greatest(covariance[i, i], lit(_VARIANCE_FLOOR))
        residual[i] = zeroifnull(residual[i])
        squared_distance += residual[i] ** 2 / variance
        for j in indexes[i + 1 :]:
            slope = covariance[i, j] / variance
            residual[j] -= slope * residual[i]
            for k in indexes[j:]:
                covariance[j, k] -= slope * covariance[i, k]
    return with_stats.select(*df.columns, sqrt(squared_distance).alias("score"))
