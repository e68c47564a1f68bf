"""Clustering and classification on candle shape features: body-to-range ratio and taker buy share."""

import logging
from datetime import datetime

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    expr,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    try_divide,
)

from candleworks.operators.timeline import Timeline, previous_value
from candleworks.schemas import CANDLE_KEY
from candleworks.storage import checkpoint

FEATURES = ("body", "taker_share")

_LOG = logging.getLogger(__name__)

_CLUSTERING_STEPS = 300
_NEWTON_STEPS = 40
_STEP_TOLERANCE = 1e-6
_SINGULAR_CONDITION = 1e13


def candle_shapes(candles: DataFrame) -> DataFrame:
    """Compute ``body`` (-1 to 1) and ``taker_share`` (0 to 1), keeping only candles for which both are valid."""
    low = col("low_price")
    high = col("high_price")
    volume = col("volume")
    open_price = col("open_price")
    close_price = col("close_price")
    buy_volume = col("taker_buy_base")
    has_valid_prices = (
        (high > low) & open_price.between(low, high) & close_price.between(low, high)
    )
    return candles.where(
        has_valid_prices & (volume > 0) & buy_volume.between(0, volume)
    ).select(
        *CANDLE_KEY,
        try_divide(close_price - open_price, high - low).alias("body"),
        try_divide(buy_volume, volume).alias("taker_share"),
    )


def label_regimes(candles: DataFrame, num_regimes: int = 4, seed: int = 7) -> DataFrame:
    """Return each candle's shape and ``regime``, its k-means cluster among the standardised shapes of all series."""
    shapes = checkpoint(candle_shapes(candles))
    stddevs = shapes.agg(*map(stddev_pop, FEATURES)).first()
    if not any(stddevs):
        return shapes.withColumn("regime", lit(0))
    scaled = array(
        *(col(name) / (stddev or 1.0) for name, stddev in zip(FEATURES, stddevs))
    )
    with_features = shapes.withColumn("features", array_to_vector(scaled))
    kmeans = KMeans(
        k=num_regimes,
        seed=seed,
        initSteps=num_regimes,
        maxIter=_CLUSTERING_STEPS,
        tol=0.01,
    )
    model = kmeans.setPredictionCol("regime").fit(with_features)
    if model.summary.numIter >= _CLUSTERING_STEPS:
        _LOG.warning("the regimes were still moving after %d steps", _CLUSTERING_STEPS)
    return model.transform(with_features).drop("features")


def score_direction(candles: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that each candle from ``cutoff`` on closes up, given the previous candle's shape.

    Trains a logistic regression on the earlier candles. The probability is null if there is no unique finite fit.
    """
    lagged = (
        Timeline.of_candles(candle_shapes(candles))
        .running(before=previous_value(struct(*FEATURES)))
        .rows
    )
    label = (col("body") > 0).alias("went_up")
    examples = checkpoint(
        lagged.where(isnotnull("before")).select(*CANDLE_KEY, label, "before.*")
    )
    log_odds = fit_log_odds(
        examples.where(col("open_time") < cutoff), FEATURES, "went_up"
    )
    probability = (
        lit(None).cast("double") if log_odds is None else 1 / (1 + exp(-log_odds))
    )
    holdout = examples.where(col("open_time") >= cutoff)
    return holdout.select(*CANDLE_KEY, "went_up", probability.alias("up_probability"))


def fit_log_odds(
    examples: DataFrame, feature_cols: tuple[str, ...], label_col: str
) -> Column | None:
    """Fit an unregularised logistic regression and return its log odds, or None if there is no unique finite fit.

    Uses Newton's method with one aggregation per iteration. Unlike MLlib's solvers, it detects when no such fit
    exists: collinear features make the Hessian singular, and separable labels prevent convergence.
    """
    moments = examples.agg(
        *(struct(avg(name), stddev_pop(name)) for name in feature_cols)
    ).first()
    if not all(stddev for _, stddev in moments):
        return None
    standardised = (
        f"(({name} - {mean!r}D) / {stddev!r}D)"
        for name, (mean, stddev) in zip(feature_cols, moments)
    )
    inputs = ["1D", *standardised]
    rows, columns = np.triu_indices(len(inputs))
    agg_exprs = [f"sum(residual * {value})" for value in inputs]
    agg_exprs += [
        f"sum(up * down * {inputs[row]} * {inputs[column]})"
        for row, column in zip(rows, columns)
    ]

    def build_log_odds(weights: np.ndarray) -> Column:
        return expr(
            " + ".join(
                f"{weight!r}D * {value}"
                for weight, value in zip(weights.tolist(), inputs)
            )
        )

    weights, hessian = np.zeros(len(inputs)), np.empty((len(inputs),) * 2)
    for _ in range(_NEWTON_STEPS):
        log_odds = build_log_odds(weights)
        scored = examples.withColumns(
            {"up": 1 / (1 + exp(-log_odds)), "down": 1 / (1 + exp(log_odds))}
        )
        totals = (
            scored.withColumn("residual", expr(f"if({label_col}, down, -up)"))
            .selectExpr(*agg_exprs)
            .first()
        )
        hessian[rows, columns] = hessian[columns, rows] = totals[len(inputs) :]
        if not np.linalg.cond(hessian) < _SINGULAR_CONDITION:
            return None
        step = np.linalg.solve(hessian, totals[: len(inputs)])
        weights += step
        if np.abs(step).max() < _STEP_TOLERANCE:
            return build_log_odds(weights)
    _LOG.warning(
        "the weights were still growing after %d steps, as they do for separable labels",
        _NEWTON_STEPS,
    )
    return None
