"""Queries for decoding, quarantining and ingesting exchange responses, and for monitoring feed health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, count, get, isnull, lit

from candleworks.jobs.screening import screen_responses, screen_subscriptions
from candleworks.operators import feed, payloads, subscriptions
from candleworks.schemas import CANDLE_FIELDS, SERIES_KEY
from candleworks.sources.exchange import Exchange, ReplayExchange
from candleworks.sources.outputs import save
from candleworks.sources.tables import read_table, stream_table
from candleworks.sources.topics import header
from candleworks.storage import make_unique_path
from candleworks.streaming.ingest import (
    CandleIngestJob,
    SubscriptionIngestJob,
    feed_to_rsi,
)
from candleworks.streaming.service import FeedServiceJob


def response_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid responses into one row per entry, with its field count and open time in milliseconds."""
    entries_df = feed.explode_entries(
        feed.parse_responses(_read_polls(spark, data_dir))
    ).where(isnull("failure"))
    return entries_df.select(
        *feed.ENTRY_ORDER,
        *SERIES_KEY,
        array_size("entry").alias("positions"),
        feed.parse_integer(get("entry", 0)).alias("open_ms"),
    )


def candle_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the valid entries of every poll into typed candles."""
    return feed.sound(feed.decode(_read_polls(spark, data_dir))).select(
        *feed.ENTRY_ORDER, *SERIES_KEY, *CANDLE_FIELDS
    )


def bad_record_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each series' valid entries, and its rejected entries and responses by failure reason."""
    route = coalesce("reason", lit("sound")).alias("route")
    return (
        feed.decode(_read_polls(spark, data_dir))
        .groupBy(*SERIES_KEY, route)
        .agg(count("*").alias("items"))
    )


def feed_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write valid entries and rejects separately and return the rejects, with index -1 for a whole response."""
    responses_df = read_table(spark, data_dir, "feed_responses")
    _, rejected_df = screen_responses(
        responses_df, out_dir or make_unique_path(spark, "feed-quarantine")
    )
    return rejected_df.drop("raw_text")


def feed_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exchange: Exchange | None = None,
) -> DataFrame:
    """Fetch and store each subscribed series' latest raw entries, up to its limit, and return a fetch summary.

    Responses come from ``exchange``, which defaults to replaying the latest stored responses.
    """
    exchange = exchange or ReplayExchange(read_table(spark, data_dir, "feed_responses"))
    responses_df = exchange.answers(
        subscriptions.first_per_series(read_table(spark, data_dir, "subscriptions"))
    )
    saved_df = save(
        feed.extract_fetched_entries(responses_df),
        out_dir or make_unique_path(spark, "feed-scan"),
    )
    first_open_ms = feed.parse_integer(get(get("entries", 0), 0))
    return saved_df.withColumns(
        {"entries": array_size("entries"), "first_open_ms": first_open_ms}
    )


def candle_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the responses to one topic per series and read back the published candles."""
    job = CandleIngestJob(
        spark, out_dir or make_unique_path(spark, CandleIngestJob.name)
    )
    job.run(stream_table(spark, data_dir, "feed_responses"))
    return payloads.parse_candles(job.topics.read()).select(
        header("poll_id", "bigint"),
        header("entry_index", "int"),
        "topic",
        *CANDLE_FIELDS,
    )


def subscribed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Start a stream for each subscribed series and return the published candles."""
    job = SubscriptionIngestJob(
        spark, out_dir or make_unique_path(spark, SubscriptionIngestJob.name)
    )
    job.run(
        stream_table(spark, data_dir, "feed_responses"),
        read_table(spark, data_dir, "subscriptions"),
    )
    return payloads.parse_candles(job.topics.read(), ("close_price",)).select(
        header("poll_id", "bigint"),
        header("entry_index", "int"),
        header("subscription_id", "bigint"),
        "topic",
        "open_time",
        "close_price",
    )


def subscription_probe(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Start only the series whose exchange probe succeeded, and return each request's outcome."""
    started_df, rejected_df = screen_subscriptions(
        read_table(spark, data_dir, "subscriptions"),
        read_table(spark, data_dir, "feed_responses", spread=True),
        out_dir or make_unique_path(spark, "subscription-probe"),
    )
    return started_df.unionByName(rejected_df).select(
        "subscription_id", "outcome", "poll_id"
    )


def controlled_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the feed service on responses, commands and connections; return polls with record and delivery counts."""
    job = FeedServiceJob(spark, out_dir or make_unique_path(spark, FeedServiceJob.name))
    job.replay(data_dir, "feed_responses", "stream_commands", "subscriber_events")
    record_counts_df = (
        job.topics.read()
        .groupBy(header("poll_id", "bigint"))
        .agg(count("*").alias("records"))
    )
    delivery_counts_df = (
        job.deliveries.read().groupBy("poll_id").agg(count("*").alias("deliveries"))
    )
    polls_df = (
        job.polls.read()
        .drop("polled_at")
        .join(record_counts_df, "poll_id", "left")
        .join(delivery_counts_df, "poll_id", "left")
    )
    return polls_df.fillna(0, ["records", "deliveries"])


def feed_to_rsi_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end pipeline from responses through candle topics to RSI topics and read back the results."""
    return feed_to_rsi(
        stream_table(spark, data_dir, "feed_responses"),
        out_dir or make_unique_path(spark, "feed-to-rsi"),
    )


def feed_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each candle's close in the topics with the latest close returned by the exchange."""
    topic_closes_df = payloads.get_latest_closes(
        read_table(spark, data_dir, "topic_records", spread=True)
    )
    return feed.reconcile(
        read_table(spark, data_dir, "feed_responses", spread=True), topic_closes_df
    )


def poll_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscribed series' next poll time: one interval after a success, five seconds after a failure."""
    subscribed_df = subscriptions.first_per_series(
        read_table(spark, data_dir, "subscriptions")
    )
    schedule_df = feed.schedule_next_polls(
        subscribed_df, read_table(spark, data_dir, "feed_responses")
    )
    return schedule_df.select(*SERIES_KEY, "last_polled_at", "last_failed", "due_at")


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' outages (consecutive failed polls) with their duration and recovery time."""
    return feed.detect_outages(
        read_table(spark, data_dir, "feed_responses", spread=True)
    )


def _read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.deduplicate_polls(read_table(spark, data_dir, "feed_responses"))
