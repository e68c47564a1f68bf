"""Simple averages, moving averages and rolling-window indicators.

Windows are row-based rather than time-based, so gaps are ignored. Their input must have one row per candle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    get,
    inline,
    isnotnull,
    lag,
    lit,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from candleworks.operators.timeline import Timeline, previous_value
from candleworks.schemas import CANDLE_KEY, SERIES_KEY

DEFAULT_WINDOW_SIZE = 5

# The fast and slow averages are treated as equal within this tolerance, relative to the slow average.
_CROSSOVER_TOLERANCE = 1e-9


def validate_window_size(window_size: int) -> None:
    if window_size < 1:
        raise ValueError(f"the window size must be at least 1, got {window_size}")


def simple_average(
    rows: DataFrame, keys: Sequence[str] = SERIES_KEY, value: str = "close_price"
) -> DataFrame:
    """Return the mean of ``value`` per key as ``average``, ignoring nulls. Supports streaming DataFrames."""
    return rows.groupBy(*keys).agg(avg(value).alias("average"))


def grouped_moving_average(
    rows: DataFrame, keys: Sequence[str] = SERIES_KEY, value: str = "close_price"
) -> DataFrame:
    """One windowless mean per key, named ``moving_average``, with the number of rows behind it."""
    return rows.groupBy(*keys).agg(
        avg(value).alias("moving_average"), count("*").alias("copies")
    )


def full_window_mean(value: str, window: WindowSpec, size: int) -> Column:
    """Return the mean of the last ``size`` rows, or null if the window has fewer than ``size`` non-null values."""
    frame = window.rowsBetween(1 - size, 0)
    return when(count(value).over(frame) == size, avg(value).over(frame))


def moving_average(
    candles: DataFrame,
    window_size: int = DEFAULT_WINDOW_SIZE,
    keys: Sequence[str] = SERIES_KEY,
    value: str = "close_price",
) -> DataFrame:
    """Compute the moving average of ``value`` over a trailing window of ``window_size`` candles in each series."""
    validate_window_size(window_size)
    series = Timeline.of_candles(candles.select(*keys, "open_time", value), keys)
    return series.trailing(
        window_size - 1,
        lambda window: {"moving_average": full_window_mean(value, window, window_size)},
    ).rows


def volatility_bands(
    candles: DataFrame, window_size: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands: the moving average of the close +/- ``deviations`` population standard deviations."""
    validate_window_size(window_size)

    def build_band_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "middle_band": full_window_mean("close_price", window, window_size),
            "width": deviations
            * stddev_pop("close_price").over(window.rowsBetween(1 - window_size, 0)),
        }

    series = Timeline.of_candles(candles.select(*CANDLE_KEY, "close_price"))
    middle = col("middle_band")
    width = col("width")
    with_stats = series.trailing(window_size - 1, build_band_columns).rows
    return with_stats.withColumns(
        {"upper_band": middle + width, "lower_band": middle - width}
    ).drop("width")


def detect_crossovers(
    candles: DataFrame, fast_period: int = 5, slow_period: int = 20
) -> DataFrame:
    """Return the candles where the fast moving average of the close crosses the slow one."""
    validate_window_size(min(fast_period, slow_period))

    def build_average_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "fast_average": full_window_mean("close_price", window, fast_period),
            "slow_average": full_window_mean("close_price", window, slow_period),
        }

    closes = candles.select(*CANDLE_KEY, "close_price").dropna(subset="close_price")
    spread = col("fast_average") - col("slow_average")
    with_direction = (
        Timeline.of_candles(closes)
        .trailing(max(fast_period, slow_period) - 1, build_average_columns)
        .where(F.abs(spread) > _CROSSOVER_TOLERANCE * F.abs("slow_average"))
        .with_columns(direction=when(spread > 0, "up").otherwise("down"))
        .running(side_before=previous_value("direction"))
    )
    crossovers = with_direction.rows.where(col("direction") != col("side_before"))
    return crossovers.select(*CANDLE_KEY, "direction", "fast_average", "slow_average")


def evaluate_window_sizes(
    candles: DataFrame, sizes: Sequence[int] = (2, 3, 5, 10, 20)
) -> DataFrame:
    """Compute the mean relative error of the moving average as a next-close forecast, per series and window size.

    Only candles with enough history for the largest window are scored, so all sizes are compared on the same rows.
    """
    validate_window_size(min(sizes))
    max_size = max(sizes)

    def build_forecast_columns(window: WindowSpec) -> dict[str, Column]:
        means = {
            f"forecast_{size}": avg("close_price").over(window.rowsBetween(-size, -1))
            for size in sizes
        }
        return {**means, "oldest_close": lag("close_price", max_size).over(window)}

    close = col("close_price")
    series = Timeline.of_candles(
        candles.select(*CANDLE_KEY, "close_price").where(close > 0)
    )
    scores = [
        struct(
            lit(size).alias("window_size"),
            count("*").alias("scored"),
            avg(F.abs(col(f"forecast_{size}") - close) / close).alias(
                "mean_relative_error"
            ),
        )
        for size in sizes
    ]
    scored = series.trailing(max_size, build_forecast_columns).rows.where(
        isnotnull("oldest_close")
    )
    return (
        scored.groupBy(*SERIES_KEY)
        .agg(array(*scores).alias("scores"))
        .select(*SERIES_KEY, inline("scores"))
    )


def detect_volume_spikes(
    candles: DataFrame, window_size: int = 20, factor: float = 4.0
) -> DataFrame:
    """Return the candles whose volume exceeds ``factor`` times the median of the preceding ``window_size`` candles."""
    validate_window_size(window_size)
    series = Timeline.of_candles(
        candles.select(*CANDLE_KEY, "volume").where(col("volume") >= 0)
    )
    with_history = series.trailing(
        window_size,
        lambda window: {
            "history": collect_list("volume").over(window.rowsBetween(-window_size, -1))
        },
    ).rows
    sorted_volumes = sort_array("history")
    median = (
        get(sorted_volumes, (window_size - 1) // 2)
        + get(sorted_volumes, window_size // 2)
    ) / 2
    return (
        with_history.where(F.size("history") == window_size)
        .select(*CANDLE_KEY, "volume", median.alias("usual_volume"))
        .withColumn("ratio", try_divide("volume", "usual_volume"))
        .where(col("ratio") > factor)
    )
