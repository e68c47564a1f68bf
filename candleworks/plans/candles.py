"""Queries that build, deduplicate, store and validate candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from candleworks.jobs.candle_table import CandleTable
from candleworks.operators import bars, market, quality, revisions, subscriptions
from candleworks.schemas import CANDLE_FIELDS, CANDLE_KEY, SERIES_KEY
from candleworks.sources.tables import read_table
from candleworks.storage import make_unique_path

RESAMPLING = {"1m": ("5m", "1h"), "1h": ("4h", "1d"), "1d": ("3d", "1w", "1M")}


def latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current candles, keeping only the latest revision of each."""
    return revisions.get_current_candles(_copies(spark, data_dir))


def latest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent candles of each series, up to its subscription's limit (default 100)."""
    limits_df = subscriptions.first_per_series(
        read_table(spark, data_dir, "subscriptions")
    )
    latest_df = market.get_latest_candles(latest_revision(spark, data_dir), limits_df)
    return latest_df.select(*CANDLE_KEY, "recency", "close_price", "volume")


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade ticks into OHLCV candles for all 15 intervals."""
    return bars.aggregate_ticks_to_bars(read_table(spark, data_dir, "trade_ticks"))


def candle_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute, hour and day candles to coarser intervals, including weeks and calendar months."""
    return bars.resample(latest_revision(spark, data_dir), RESAMPLING)


def late_candle_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the candles a live job would finalise, backfill late revisions and return the upserted rows."""
    table = CandleTable(spark, out_dir or make_unique_path(spark, "late-backfill"))
    revisions_df = _copies(spark, data_dir)
    is_on_time = col("received_at") < revisions.revision_deadline()
    table.merge(revisions_df.where(is_on_time), load_no=1)
    return table.merge(revisions_df.where(~is_on_time), load_no=2).select(
        *SERIES_KEY,
        *CANDLE_FIELDS,
        "revision",
        col("replaced_revision").alias("live_revision"),
        when(isnull("replaced_revision"), "insert")
        .otherwise("update")
        .alias("change_kind"),
    )


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each series and the number of exchange requests needed to backfill them."""
    return quality.find_gaps(_copies(spark, data_dir))


def candle_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the close across gaps of up to 100 candles to produce evenly spaced series for charts."""
    return quality.fill_gaps(latest_revision(spark, data_dir))


def candle_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality rule violations in the current candles."""
    return quality.find_rule_violations(latest_revision(spark, data_dir))


def revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-series statistics on duplicate, changed and out-of-order revisions."""
    return revisions.summarize_revisions(_copies(spark, data_dir))


def _copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candle_revisions")
