"""One-step-ahead volume forecasting for candle series."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, isnotnull, ln

from candleworks.operators.timeline import Timeline
from candleworks.schemas import CANDLE_KEY
from candleworks.storage import checkpoint

LAGS = 5
LEVEL_WINDOW = 30

_FEATURES = (*(f"lag_{lag}" for lag in range(2, LAGS + 1)), "level")


def forecast_volume(candles: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the ``actual`` log volume, the previous value as ``naive`` and a ``forecast``, from ``cutoff`` on.

    A single linear model is trained on all series before the cutoff. It predicts the change in log volume from
    earlier lags and a longer moving average, each relative to the last log volume, so it is scale-invariant.
    If there is no training data, the forecast falls back to that moving average.
    """

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        lags = {
            f"lag_{lag}": F.lag("actual", lag).over(window)
            for lag in range(1, LAGS + 1)
        }
        return {
            **lags,
            "level": avg("actual").over(window.rowsBetween(-LEVEL_WINDOW, -1)),
        }

    log_volumes = candles.where(col("volume") > 0).select(
        *CANDLE_KEY, ln("volume").alias("actual")
    )
    lagged = (
        Timeline.of_candles(log_volumes).trailing(LEVEL_WINDOW, build_lag_features).rows
    )
    examples = checkpoint(
        lagged.where(isnotnull(f"lag_{LAGS}")).withColumnRenamed("lag_1", "naive")
    )

    naive = col("naive")
    differences = [col(name) - naive for name in _FEATURES]
    train = examples.where(col("open_time") < cutoff).select(
        array_to_vector(array(*differences)).alias("features"),
        (col("actual") - naive).alias("label"),
    )
    forecast = col("level")
    if not train.isEmpty():
        model = LinearRegression(solver="normal", regParam=1e-6).fit(train)
        weighted_terms = (
            value * float(weight)
            for value, weight in zip(differences, model.coefficients)
        )
        forecast = sum(weighted_terms, naive + model.intercept)
    holdout = examples.where(col("open_time") >= cutoff)
    return holdout.select(*CANDLE_KEY, "actual", naive, forecast.alias("forecast"))
