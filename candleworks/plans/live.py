"""Queries that replay candles and trades through the streaming jobs until the input is exhausted."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.operators.analyses import buying_pressure
from candleworks.operators.payloads import parse_json_payload
from candleworks.plans.analysis import BUYER_LED_SHARE
from candleworks.sources.outputs import BatchAppendTable
from candleworks.storage import make_unique_path
from candleworks.streaming.candles import (
    CandleChangeCaptureJob,
    CandleFinalizationJob,
    CandleAnalysisJob,
    IndicatorJob,
)
from candleworks.streaming.trades import (
    TradeCandleJob,
    SlidingAverageJob,
    TradeRangeCheckJob,
)


def final_candles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each candle exactly once, using its latest revision as of two intervals after it closed."""
    job = CandleFinalizationJob(
        spark, out_dir or make_unique_path(spark, CandleFinalizationJob.name)
    )
    job.replay(data_dir, "candle_revisions")
    return job.candles.read()


def result_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the buying-pressure analysis on the stream of finalized candles and return the sink's contents."""
    output_dir = out_dir or make_unique_path(spark, CandleAnalysisJob.name)
    sink = BatchAppendTable(
        spark,
        f"{output_dir}/results",
        "symbol string, interval_code string, open_time timestamp, relative_range double, "
        "taker_share double, buyer_led boolean",
    )
    parameters = {"threshold": BUYER_LED_SHARE}
    job = CandleAnalysisJob(
        spark,
        output_dir,
        buying_pressure,
        sink.append,
        parameters,
        candle_by_candle=True,
    )
    job.replay(data_dir, "candle_revisions")
    return sink.read()


def streaming_indicators(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the moving average and relative strength index (RSI) on the stream of finalized candles."""
    job = IndicatorJob(spark, out_dir or make_unique_path(spark, IndicatorJob.name))
    job.replay(data_dir, "candle_revisions")
    return job.results.read()


def candle_change_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Capture revisions that insert a candle or change its values, and read them back from the change topics."""
    job = CandleChangeCaptureJob(
        spark, out_dir or make_unique_path(spark, CandleChangeCaptureJob.name)
    )
    job.replay(data_dir, "candle_revisions")
    payload_schema = (
        "revision bigint, symbol string, interval_code string, open_time timestamp, change_kind string, "
        "close double, volume double"
    )
    changes = parse_json_payload(job.topics.read().select("payload"), payload_schema)
    return changes.drop("payload").withColumnRenamed("close", "close_price")


def streaming_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate streaming trades into one-minute candles, allowing two minutes of lateness after each window ends."""
    job = TradeCandleJob(spark, out_dir or make_unique_path(spark, TradeCandleJob.name))
    job.replay(data_dir, "trade_ticks")
    return job.bars.read()


def sliding_average_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each symbol's average trade price over a five-minute window that slides every minute."""
    job = SlidingAverageJob(
        spark, out_dir or make_unique_path(spark, SlidingAverageJob.name)
    )
    job.replay(data_dir, "trade_ticks")
    return job.windows.read()


def tick_candle_stream_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each streaming trade to its published one-minute candle and check its price against the candle's range."""
    job = TradeRangeCheckJob(
        spark, out_dir or make_unique_path(spark, TradeRangeCheckJob.name)
    )
    job.replay(data_dir, "trade_ticks", "candle_revisions")
    return job.checked()
