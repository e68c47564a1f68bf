"""Queries that train and apply models on the latest revision of each candle."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from candleworks.models import anomalies, shapes, volume
from candleworks.plans.candles import latest_revision

TRAINING_END = datetime(2024, 2, 20, tzinfo=UTC)


def candle_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable candle to one of four regimes based on direction and buying pressure."""
    return shapes.label_regimes(latest_revision(spark, data_dir))


def direction_classifier(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_END
) -> DataFrame:
    """Train on candles before ``cut`` and predict the probability that each remaining candle closes up."""
    return shapes.score_direction(latest_revision(spark, data_dir), cut)


def volume_forecast(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_END
) -> DataFrame:
    """Train on candles before ``cut`` and forecast log volume for the remaining candles."""
    return volume.forecast_volume(latest_revision(spark, data_dir), cut)


def candle_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score price, range and volume anomalies within each series, and give a reason for each invalid candle."""
    return anomalies.score_anomalies(latest_revision(spark, data_dir))
