"""Built-in and user-defined analyses, and evaluation of submitted analysis jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from candleworks.functions.times import utc_day
from candleworks.operators.averages import (
    DEFAULT_WINDOW_SIZE,
    moving_average,
    simple_average,
)
from candleworks.operators.revisions import get_current_candles
from candleworks.operators.skew import lookup_join
from candleworks.operators.timeline import Timeline, position, previous_value, total
from candleworks.schemas import CANDLE_KEY

Analysis = Callable[..., DataFrame]

SIMPLE = "simple"
MOVING_AVERAGE = "moving_average"
ANALYSES: dict[str, Analysis] = {SIMPLE: simple_average, MOVING_AVERAGE: moving_average}


def get_analysis(analysis_type: str) -> Analysis:
    """Look up a built-in analysis by its exact name."""
    if analysis_type not in ANALYSES:
        raise ValueError(
            f"unknown analysis type {analysis_type!r}; choose from {', '.join(ANALYSES)}"
        )
    return ANALYSES[analysis_type]


def analyse(
    revisions: DataFrame, analysis: Analysis | str = SIMPLE, **parameters
) -> DataFrame:
    """Apply an analysis, given as a function or by name, to the current revision of each candle."""
    analysis_fn = get_analysis(analysis) if isinstance(analysis, str) else analysis
    return get_current_candles(revisions).transform(analysis_fn, **parameters)


def buying_pressure(candles: DataFrame, threshold: float) -> DataFrame:
    """Example custom analysis: compute each candle's relative range and flag taker buy shares above ``threshold``."""
    price_range = col("high_price") - col("low_price")
    taker_share = when(col("volume") > 0, col("taker_buy_base") / col("volume"))
    return candles.select(
        *CANDLE_KEY,
        when(col("open_price") > 0, price_range / col("open_price")).alias(
            "relative_range"
        ),
        taker_share.alias("taker_share"),
        (taker_share > threshold).alias("buyer_led"),
    )


def daily_summary(candles: DataFrame) -> DataFrame:
    """Example order-dependent analysis: aggregate range, volume and count of higher closes per topic and UTC day."""
    close = struct("close_price")
    lagged = (
        Timeline.of_candles(candles, ["topic"])
        .running(before=previous_value(close))
        .rows
    )
    return lagged.groupBy("topic", utc_day("open_time").alias("trade_day")).agg(
        count("*").alias("candles"),
        F.max("high_price").alias("day_high"),
        F.min("low_price").alias("day_low"),
        F.sum("volume").alias("day_volume"),
        count_if(col("close_price") > col("before.close_price")).alias("rises"),
    )


def validate_jobs(jobs: DataFrame) -> DataFrame:
    """Apply defaults to submitted jobs and add the rejection reason as ``refusal``, which is null for valid jobs."""
    analysis_type = col("analysis_type")
    rejection_reason = (
        when(isnull("job_name") | isnull("topic"), "invalid")
        .when(~analysis_type.isin(*ANALYSES), "unsupported")
        .when(
            (analysis_type == MOVING_AVERAGE) & (col("window_size") < 1), "bad_window"
        )
    )
    with_defaults = jobs.fillna(
        {"analysis_type": SIMPLE, "window_size": DEFAULT_WINDOW_SIZE}
    )
    return with_defaults.withColumn("refusal", rejection_reason)


def compute_latest_results(jobs: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute the latest result of every runnable job over ``closes`` (topic, open_time, close_price).

    All jobs share a single pass. Closes are cumulatively summed in descending time order, so the row at position
    ``n`` gives the latest moving average of size ``n``, and each job only needs a lookup.
    """
    series = Timeline.of_candles(
        closes.select("topic", "open_time", "close_price"), ["topic"]
    )
    topic_stats = series.rows.groupBy("topic").agg(
        count("*").alias("candles"), avg("close_price").alias("mean")
    )

    is_moving_average = col("analysis_type") == MOVING_AVERAGE
    requested_windows = (
        jobs.where(is_moving_average)
        .select("topic", col("window_size").cast("long"))
        .distinct()
    )
    running_totals = series.reversed().running(
        window_size=position(),
        priced=total(isnotnull("close_price").cast("long")),
        summed=total("close_price"),
    )
    full_windows = running_totals.rows.where(col("priced") == col("window_size"))
    averages = full_windows.join(
        requested_windows, ["topic", "window_size"], "left_semi"
    ).select(
        "topic",
        "window_size",
        (col("summed") / col("window_size")).alias("window_mean"),
    )

    joined = lookup_join(
        lookup_join(jobs, topic_stats, ["topic"], "left"),
        averages,
        ["topic", "window_size"],
        "left",
    )
    return joined.select(
        "job_id",
        concat_ws("-", "job_name", "analysis_type").alias("query_name"),
        coalesce("candles", lit(0)).alias("candles"),
        when(is_moving_average, col("window_mean"))
        .otherwise(col("mean"))
        .alias("result"),
    )
