"""Queries for subscriptions, the stream lifecycle, subscribers and the control API."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from candleworks.jobs.screening import screen_requests
from candleworks.operators import (
    control,
    registry,
    subscribers,
    subscriptions,
    throttle,
)
from candleworks.schemas import RECORD_KEY
from candleworks.sources.outputs import save
from candleworks.sources.tables import read_table, stream_table
from candleworks.storage import make_unique_path
from candleworks.streaming.clients import RateLimitJob, SubscriberSessionJob
from candleworks.streaming.topic_jobs import SubscriberFanOutJob


def subscription_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription request with defaults applied, validation errors and, if valid, its stream ID."""
    return subscriptions.validate(read_table(spark, data_dir, "subscriptions")).drop(
        "requested_at"
    )


def new_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid subscription request for each unregistered stream ID."""
    registered_ids_df = registry.get_registered_ids(_commands(spark, data_dir))
    return subscriptions.unregistered(
        read_table(spark, data_dir, "subscriptions"), registered_ids_df
    )


def known_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pause, resume and stop requests that target a registered stream."""
    requests_df = _read_api_requests(spark, data_dir).select(
        "request_id", "requested_at", "route", "stream_id"
    )
    return registry.filter_known_stream_requests(
        requests_df, _commands(spark, data_dir)
    )


def refused_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connection attempts a gateway would reject because the stream was unregistered at the time."""
    join_events_df = (
        _read_subscriber_events(spark, data_dir)
        .where(col("kind") == subscribers.JOIN)
        .drop("kind")
        .distinct()
    )
    return registry.find_unknown_stream_connections(
        join_events_df, _commands(spark, data_dir)
    )


def stream_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each started stream's current status, config and timestamps."""
    return registry.registry(_commands(spark, data_dir))


def stream_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each stream's status history (SCD Type 2) for uptime reports and point-in-time lookups."""
    return registry.build_status_history(_commands(spark, data_dir))


def active_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that were appended while their stream was active."""
    active_df = registry.filter_active_records(
        read_table(spark, data_dir, "topic_records"), _commands(spark, data_dir)
    )
    return active_df.select(*RECORD_KEY, "appended_at")


def stale_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag active streams whose topics have received no records for more than two intervals."""
    return registry.compute_staleness(
        _commands(spark, data_dir), read_table(spark, data_dir, "topic_records")
    )


def live_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's current subscribers and the time they connected."""
    return subscribers.members(_read_subscriber_events(spark, data_dir))


def subscriber_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each stored record to the current subscribers of its stream."""
    deliveries_df = subscribers.fan_out(
        read_table(spark, data_dir, "topic_records"),
        _read_subscriber_events(spark, data_dir),
    )
    return deliveries_df.select(
        *RECORD_KEY, "subscriber_id", length("payload").alias("payload_bytes")
    )


def peak_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stream's peak concurrent subscriber count, for broadcast capacity planning."""
    return subscribers.summarize_subscriber_counts(
        _read_subscriber_events(spark, data_dir)
    )


def subscriber_sessions_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the connection events into a session table and return it."""
    job = SubscriberSessionJob(
        spark, out_dir or make_unique_path(spark, SubscriberSessionJob.name)
    )
    job.replay(data_dir, "subscriber_events")
    return job.sessions.read().drop("end_event_id")


def live_broadcast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream active streams' records to the subscribers connected at append time and return the deliveries."""
    job = SubscriberFanOutJob(
        spark, out_dir or make_unique_path(spark, SubscriberFanOutJob.name)
    )
    records_stream = stream_table(spark, data_dir, "topic_records")
    job.run(
        records_stream,
        _commands(spark, data_dir),
        _read_subscriber_events(spark, data_dir),
    )
    return job.deliveries.read().select(*RECORD_KEY, "subscriber_id", "appended_at")


def rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each request with an API key against a sliding-window limit of 100 admitted per client per minute."""
    return throttle.decide(_read_api_requests(spark, data_dir))


def rate_limit_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rate-limit the request stream and return admitted and rejected counts per client and minute."""
    job = RateLimitJob(spark, out_dir or make_unique_path(spark, RateLimitJob.name))
    job.replay(data_dir, "api_requests")
    return job.by_minute()


def control_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate control requests, write the command log and registry, and return each request's outcome."""
    outcomes_df = screen_requests(
        _read_api_requests(spark, data_dir),
        out_dir or make_unique_path(spark, "control-requests"),
    )
    is_successful_start = (col("route") == registry.START) & (
        col("outcome") == control.OK
    )
    registered_stream = when(is_successful_start, col("stream_id")).alias(
        "registered_stream"
    )
    return outcomes_df.select("request_id", "outcome", registered_stream)


def approx_active_clients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store daily cardinality sketches and use them to estimate distinct clients per day and trailing week."""
    sketches_df = control.daily_client_sketches(_read_api_requests(spark, data_dir))
    return control.weekly_clients(
        save(sketches_df, out_dir or make_unique_path(spark, "client-sketches"))
    )


def heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter clients that account for at least 0.5% of all requests with an API key."""
    return control.heavy_clients(_read_api_requests(spark, data_dir))


def _commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_commands")


def _read_subscriber_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriber_events")


def _read_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")
