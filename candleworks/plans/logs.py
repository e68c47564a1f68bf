"""Queries that store, read and summarise the central log."""

from pyspark.sql import DataFrame, SparkSession

from candleworks.models.log_patterns import learn_patterns
from candleworks.operators import logs
from candleworks.operators.registry import get_registered_ids
from candleworks.sources.log_store import LogStore
from candleworks.sources.tables import read_table, stream_table
from candleworks.storage import make_unique_path
from candleworks.streaming.logs import ErrorAlertJob, LogIngestJob


def log_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid log entries with their arrival date, filling in defaults for missing timestamps and metadata."""
    return logs.complete(logs.filter_valid_entries(_entries(spark, data_dir)))


def log_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream log entries into the log store and return its contents."""
    columns = (
        "log_id",
        "service",
        "log_date",
        "log_level",
        "message",
        "logged_time",
        "metadata_json",
    )
    return _populate_log_store(spark, data_dir, out_dir).read().select(*columns)


def log_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: str = "ingest-service",
    log_date: str = "20240229",
) -> DataFrame:
    """Update the log store and read the entries for one service and date, in append order."""
    lines = _populate_log_store(spark, data_dir, out_dir).scan(service, log_date)
    return lines.select("log_id", "line_no", "received_at", "log_level", "message")


def log_level_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the severity and formatted console line for each valid entry at INFO or above."""
    return logs.format_console_lines(
        logs.filter_valid_entries(_entries(spark, data_dir))
    )


def log_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries, warnings and errors per service and arrival date."""
    return logs.daily_summary(_entries(spark, data_dir))


def log_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each service's errors into bursts separated by gaps of more than one minute."""
    return logs.detect_error_bursts(_entries(spark, data_dir))


def stream_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and errors per stream, using the stream ID in each entry's free-form metadata."""
    registered_ids = get_registered_ids(read_table(spark, data_dir, "stream_commands"))
    return logs.count_errors_by_stream(_entries(spark, data_dir), registered_ids)


def log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring message templates per service, each with a count and an example."""
    return learn_patterns(_entries(spark, data_dir))


def log_error_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return streaming alerts for services that log five or more errors within a five-minute window."""
    job = ErrorAlertJob(spark, out_dir or make_unique_path(spark, ErrorAlertJob.name))
    job.replay(data_dir, "log_entries")
    return job.alerts.read()


def _populate_log_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> LogStore:
    job = LogIngestJob(spark, out_dir or make_unique_path(spark, LogIngestJob.name))
    job.run(stream_table(spark, data_dir, "log_entries"))
    return job.store


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_entries")
