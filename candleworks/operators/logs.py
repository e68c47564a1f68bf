"""Validate and normalise log entries, and build reports from them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    nullif,
    replace,
    struct,
    unix_date,
    unix_micros,
    upper,
    when,
)

from candleworks.functions.columns import map_lookup
from candleworks.functions.json_text import is_object, top_level_fields
from candleworks.functions.times import SECOND, floor_div, iso_text, utc_day
from candleworks.operators.timeline import Timeline, previous_value, total
from candleworks.storage import checkpoint

# Level names and severities from Python's logging module. Unknown names default to INFO.
SEVERITIES = {
    "NOTSET": 0,
    "DEBUG": 10,
    "INFO": 20,
    "WARN": 30,
    "WARNING": 30,
    "ERROR": 40,
    "FATAL": 50,
    "CRITICAL": 50,
}

ARRIVAL_ORDER = ("received_at", "log_id")


def severity(level: Column | str = "log_level") -> Column:
    """Return the numeric severity of a level name. Matching is case-insensitive but does not trim whitespace."""
    return coalesce(map_lookup(upper(level), SEVERITIES), lit(SEVERITIES["INFO"]))


def is_error() -> Column:
    return severity() >= SEVERITIES["ERROR"]


def refusal() -> Column:
    """Return an entry's rejection reason, or null if it is valid."""
    metadata = col("metadata_json")
    return (
        when(coalesce(length("service"), lit(0)) == 0, "no_service")
        .when(isnull("log_level"), "no_level")
        .when(isnull("message"), "no_message")
        .when(metadata.isNotNull() & ~is_object(metadata), "bad_metadata")
    )


def filter_valid_entries(entries: DataFrame) -> DataFrame:
    return entries.where(refusal().isNull())


def complete(entries: DataFrame) -> DataFrame:
    """Prepare entries for storage: derive ``log_date`` from the arrival time and fill in missing times and metadata."""
    received_date = utc_day("received_at")
    return entries.select(
        "log_id",
        "received_at",
        "service",
        replace(received_date.cast("string"), lit("-")).alias("log_date"),
        "log_level",
        "message",
        coalesce(nullif(col("client_time"), lit("")), iso_text("received_at")).alias(
            "logged_time"
        ),
        coalesce("metadata_json", lit("{}")).alias("metadata_json"),
    )


def format_console_lines(entries: DataFrame, level: str = "INFO") -> DataFrame:
    """Return the severity and a ``[service] message`` line for each entry at or above ``level``."""
    line = concat(lit("["), "service", lit("] "), "message")
    formatted = entries.select(
        "log_id", severity().alias("severity"), line.alias("line")
    )
    return formatted.where(col("severity") >= SEVERITIES[level])


def daily_summary(entries: DataFrame) -> DataFrame:
    """Count entries, warnings and errors per service and arrival day, with the day-over-day change in errors."""
    daily_counts = (
        entries.where(isnotnull("service"))
        .groupBy("service", utc_day("received_at").alias("log_day"))
        .agg(
            count("*").alias("entries"),
            count_if(severity() == SEVERITIES["WARNING"]).alias("warnings"),
            count_if(is_error()).alias("errors"),
        )
    )
    prev_day_window = (
        Window.partitionBy("service").orderBy(unix_date("log_day")).rangeBetween(-1, -1)
    )
    errors = col("errors")
    return daily_counts.withColumns(
        {
            "error_share": errors / col("entries"),
            "error_change": errors
            - coalesce(F.sum(errors).over(prev_day_window), lit(0)),
        }
    )


def detect_error_bursts(entries: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Sessionise each service's errors into bursts separated by gaps longer than ``gap_seconds``.

    Errors in the same time bucket of that length always share a burst, so buckets are pre-aggregated before sorting.
    """
    gap_micros = gap_seconds * SECOND
    buckets = (
        entries.where(isnotnull("service") & is_error())
        .groupBy(
            "service", floor_div(unix_micros("received_at"), gap_micros).alias("slot")
        )
        .agg(
            F.min(struct(*ARRIVAL_ORDER, "message")).alias("first"),
            F.max("received_at").alias("ended_at"),
            count("*").alias("errors"),
        )
    )
    is_same_burst = (
        unix_micros("first.received_at") - unix_micros("error_before") <= gap_micros
    )
    with_burst_ids = (
        Timeline.of(checkpoint(buckets), ["service"], ["slot"])
        .running(error_before=previous_value("ended_at"))
        .running(burst=total(when(is_same_burst, 0).otherwise(1)))
    )
    bursts = with_burst_ids.rows.groupBy("service", "burst").agg(
        F.min("first").alias("first"),
        F.max("ended_at").alias("ended_at"),
        F.sum("errors").alias("errors"),
    )
    return bursts.select(
        col("first.log_id").alias("first_log_id"),
        "service",
        col("first.received_at").alias("began_at"),
        "ended_at",
        "errors",
        col("first.message").alias("first_message"),
    )


def count_errors_by_stream(
    entries: DataFrame, registered_streams: DataFrame
) -> DataFrame:
    """Count entries and errors per metadata ``stream_id``, and flag whether each is in ``registered_streams``."""
    metadata = col("metadata_json")
    fields = entries.where(is_object(metadata)).select(
        "*", inline(top_level_fields(metadata))
    )
    stream_entries = fields.where(
        (col("field_name") == "stream_id") & isnotnull("text")
    )
    stream_stats = stream_entries.groupBy(col("text").alias("stream_id")).agg(
        count("*").alias("entries"),
        count_if(is_error()).alias("errors"),
        F.max(when(is_error(), struct(*ARRIVAL_ORDER, "message"))).alias("last"),
    )
    return stream_stats.join(
        registered_streams.withColumn("found", lit(True)), "stream_id", "left"
    ).select(
        "stream_id",
        "entries",
        "errors",
        col("last.received_at").alias("last_error_at"),
        col("last.message").alias("last_error"),
        isnotnull("found").alias("registered"),
    )
