"""Queries for analysis jobs, moving averages and technical indicators over current candles."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from candleworks.jobs.analysis_table import materialize_changelog
from candleworks.jobs.average_table import AverageTable
from candleworks.jobs.screening import run_analysis_jobs
from candleworks.operators import analyses, averages, indicators
from candleworks.operators.averages import DEFAULT_WINDOW_SIZE
from candleworks.operators.payloads import get_latest_closes
from candleworks.plans.candles import latest_revision
from candleworks.schemas import CANDLE_KEY
from candleworks.sources import results
from candleworks.sources.outputs import BatchAppendTable, UpsertTable
from candleworks.sources.tables import bind_output_to_snapshot, read_table, stream_table
from candleworks.sources.topics import ParquetTopicStore
from candleworks.storage import checkpoint, make_unique_path
from candleworks.streaming.topic_jobs import CustomTopicAnalysisJob, TopicAnalysisJob

REFRESH_START = datetime(2024, 2, 15, tzinfo=UTC)
BUYER_LED_SHARE = 0.6


def simple_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean close of each series' current candles (the default analysis)."""
    return analyses.analyse(_copies(spark, data_dir), analyses.SIMPLE)


def moving_average_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean close per series over all revisions, without deduplication or windowing."""
    return averages.grouped_moving_average(_copies(spark, data_dir))


def moving_average(
    spark: SparkSession, data_dir: str, window_size: int = DEFAULT_WINDOW_SIZE
) -> DataFrame:
    """Compute each series' moving average of the close over the last ``window_size`` candles."""
    return analyses.analyse(
        _copies(spark, data_dir), analyses.MOVING_AVERAGE, window_size=window_size
    )


def custom_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an example custom analysis that computes each current candle's range and buying pressure."""
    return analyses.analyse(
        _copies(spark, data_dir), analyses.buying_pressure, threshold=BUYER_LED_SHARE
    )


def named_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the submitted analysis jobs and return each job's latest result or rejection reason."""
    completed_df, rejected_df = run_analysis_jobs(
        read_table(spark, data_dir, "analysis_jobs"),
        read_table(spark, data_dir, "topic_records", spread=True),
        out_dir or make_unique_path(spark, "named-analysis"),
    )
    results_df = completed_df.select(
        "job_id", lit("done").alias("status"), "query_name", "candles", "result"
    )
    return results_df.unionByName(
        rejected_df.selectExpr("job_id", "refusal as status"), allowMissingColumns=True
    )


def running_average(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the topics through the default analysis and return each topic's final mean close."""
    output_path = out_dir or make_unique_path(spark, "running-average")
    schema = "topic string, candles bigint, priced bigint, average double"
    table = UpsertTable(spark, f"{output_path}/averages", schema, ["topic"])
    job = TopicAnalysisJob(spark, output_path, "closes", table.upsert)
    job.run(stream_table(spark, data_dir, "topic_records", spread=True))
    return table.read()


def topic_moving_average(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window_size: int = DEFAULT_WINDOW_SIZE,
) -> DataFrame:
    """Stream the topics through the moving average and return the latest published result for each candle."""
    output_path = out_dir or make_unique_path(spark, "topic-moving-average")
    topic_store = ParquetTopicStore(spark, f"{output_path}/results")
    sink = results.topic_sink(topic_store, analyses.MOVING_AVERAGE)
    job = TopicAnalysisJob(
        spark, output_path, "closes", sink, analyses.MOVING_AVERAGE, window_size
    )
    job.run(stream_table(spark, data_dir, "topic_records", spread=True))
    result_schema = "open_time timestamp, close_price double, moving_average double"
    return results.get_latest_results(topic_store.read(), result_schema, ["open_time"])


def topic_custom_analysis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the topics through an example custom analysis that computes a daily summary per topic."""
    output_path = out_dir or make_unique_path(spark, CustomTopicAnalysisJob.name)
    changelog = BatchAppendTable(
        spark,
        f"{output_path}/changes",
        "topic string, trade_day date, candles bigint, day_high double, day_low double, day_volume double, "
        "rises bigint, retracted boolean",
    )
    job = CustomTopicAnalysisJob(
        spark, output_path, "daily-summary", analyses.daily_summary, changelog.append
    )
    job.run(stream_table(spark, data_dir, "topic_records", spread=True))
    return materialize_changelog(changelog.read())


def result_topic_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each topic's mean close to its ``analysis-simple-`` topic and read back the results."""
    output_path = out_dir or make_unique_path(spark, "result-topics")
    topic_store = ParquetTopicStore(spark, output_path)
    token = bind_output_to_snapshot(spark, data_dir, "topic_records", output_path)
    closes_df = get_latest_closes(
        read_table(spark, data_dir, "topic_records", spread=True)
    )
    averages_df = averages.simple_average(closes_df, ["topic"])
    results.topic_sink(topic_store, analyses.SIMPLE)(checkpoint(averages_df), token)
    return results.get_latest_results(topic_store.read(), "average double")


def moving_average_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = REFRESH_START,
) -> DataFrame:
    """Store the averages as of ``since``, merge the remaining revisions and return the upserted rows."""
    output_path = out_dir or make_unique_path(spark, "average-refresh")
    bind_output_to_snapshot(spark, data_dir, "candle_revisions", output_path)
    table = AverageTable(spark, output_path)
    revisions_df = _copies(spark, data_dir)
    table.merge(revisions_df.where(col("received_at") < since), token=f"before {since}")
    changes_df = table.merge(
        revisions_df.where(col("received_at") >= since), token=f"since {since}"
    )
    return changes_df.selectExpr(
        *CANDLE_KEY, "change_kind", "old_average", "moving_average as new_average"
    )


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index (RSI) over each series' full history."""
    return indicators.rsi(latest_revision(spark, data_dir))


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-period EMAs of the close, the MACD line and the signal line."""
    return indicators.macd(latest_revision(spark, data_dir))


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period average true range (ATR) for each series."""
    return indicators.average_true_range(latest_revision(spark, data_dir))


def volatility_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands at two standard deviations from the 20-period moving average."""
    return averages.volatility_bands(latest_revision(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles where a series' 5-period and 20-period moving averages cross."""
    return averages.detect_crossovers(latest_revision(spark, data_dir))


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well moving averages of 2, 3, 5, 10 and 20 periods predict each series' next close."""
    return averages.evaluate_window_sizes(latest_revision(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles whose volume exceeds four times the median of the preceding 20 candles."""
    return averages.detect_volume_spikes(latest_revision(spark, data_dir))


def _copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candle_revisions")
