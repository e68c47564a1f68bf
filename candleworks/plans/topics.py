"""Queries that write, read, profile and compact topics."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    length,
    when,
)

from candleworks.functions.json_text import key_count, decode_utf8
from candleworks.functions.names import parse_series_topic, stream_id
from candleworks.jobs.publishing import publish_candles, publish_messages
from candleworks.jobs.screening import screen_records
from candleworks.operators import payloads, records
from candleworks.operators.revisions import get_current_candles
from candleworks.schemas import CANDLE_FIELDS, RECORD_KEY, SERIES_KEY
from candleworks.sources.outputs import BatchAppendTable, save
from candleworks.sources.tables import bind_output_to_snapshot, read_table, stream_table
from candleworks.sources.topics import ParquetTopicStore, header, filter_records
from candleworks.storage import checkpoint, make_unique_path
from candleworks.streaming.service import FRAME_SCHEMA, MultiConsumerTailJob
from candleworks.streaming.topic_jobs import TopicArchiveJob, TopicTailJob

TAIL_START = datetime(2024, 2, 15, tzinfo=UTC)


def stream_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' stream ID and whether the ID parses back to the same series key."""
    series = (
        read_table(spark, data_dir, "candle_revisions").select(*SERIES_KEY).distinct()
    )
    parsed_key = parse_series_topic(stream_id())
    is_reversible = least(
        *(col(name).eqNullSafe(parsed_key[name]) for name in SERIES_KEY)
    )
    return series.withColumns({"stream_id": stream_id(), "reversible": is_reversible})


def payload_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record's payload as text, returning null for invalid UTF-8."""
    return _read_topic_records(spark, data_dir).select(
        *RECORD_KEY, decode_utf8("payload").alias("payload_text")
    )


def candle_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stream topic records into typed candles, deriving symbol and interval from the topic name."""
    return payloads.parse_series_candles(
        _read_topic_records(spark, data_dir, spread=True)
    ).select(*RECORD_KEY, *SERIES_KEY, *CANDLE_FIELDS)


def candle_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish every candle revision as JSON, then read back and parse the published records."""
    output_dir = out_dir or make_unique_path(spark, "candle-encode")
    topic_store = ParquetTopicStore(spark, output_dir)
    token = bind_output_to_snapshot(spark, data_dir, "candle_revisions", output_dir)
    publish_candles(read_table(spark, data_dir, "candle_revisions"), topic_store, token)
    return payloads.parse_candles(topic_store.read()).select(
        header("revision", "bigint"),
        "topic",
        "msg_offset",
        col("payload").cast("string"),
        *CANDLE_FIELDS,
    )


def topic_sink(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Seed new topics with the latest revision of each candle and return each topic's offset range."""
    output_dir = out_dir or make_unique_path(spark, "topic-sink")
    topic_store = ParquetTopicStore(spark, output_dir)
    token = bind_output_to_snapshot(spark, data_dir, "candle_revisions", output_dir)
    candles = checkpoint(
        get_current_candles(read_table(spark, data_dir, "candle_revisions"))
    )
    publish_candles(candles, topic_store, token)
    return records.build_topic_catalog(topic_store.read()).select(
        "topic", "records", "first_offset", "next_offset"
    )


def message_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the messages that are JSON objects, in the order sent, and return the records."""
    output_dir = out_dir or make_unique_path(spark, "message-publish")
    topic_store = ParquetTopicStore(spark, f"{output_dir}/topics")
    token = bind_output_to_snapshot(spark, data_dir, "outbound_messages", output_dir)
    messages = read_table(spark, data_dir, "outbound_messages", spread=True)
    publish_messages(messages, topic_store, f"{output_dir}/quarantine", token)
    text = col("payload").cast("string")
    return topic_store.read().select(
        header("message_id", "bigint"),
        "topic",
        "msg_offset",
        text,
        key_count(text).alias("key_count"),
    )


def topic_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream all topics into an archive and return each archived record's position and payload size."""
    job = TopicArchiveJob(
        spark, out_dir or make_unique_path(spark, TopicArchiveJob.name)
    )
    job.run(stream_table(spark, data_dir, "topic_records"))
    return job.records().select(*RECORD_KEY, "appended_at", _payload_bytes())


def topic_tail(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = TAIL_START,
) -> DataFrame:
    """Tail all topics from ``since`` and return each record's JSON value, parsed without a schema."""
    job = TopicTailJob(spark, out_dir or make_unique_path(spark, TopicTailJob.name))
    job.run(
        filter_records(
            stream_table(spark, data_dir, "topic_records", spread=True), since=since
        )
    )
    return job.values.read()


def tail_consumers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Send each consumer the records appended while it was subscribed, and count them by partition."""
    output_dir = out_dir or make_unique_path(spark, MultiConsumerTailJob.name)
    frame_sink = BatchAppendTable(spark, f"{output_dir}/frames", FRAME_SCHEMA)
    job = MultiConsumerTailJob(spark, output_dir, frame_sink.append)
    job.replay(data_dir, "topic_records", "subscriber_events")
    sent_offset = when(isnotnull("frame"), col("msg_offset"))
    consumer_records = frame_sink.read().unionByName(
        job.quarantine.read(), allowMissingColumns=True
    )
    return consumer_records.groupBy(
        "join_event_id", "partition_no", "topic", "subscriber_id"
    ).agg(
        count(sent_offset).alias("frames"),
        count_if(isnull("frame")).alias("skipped"),
        F.min(sent_offset).alias("first_offset"),
        F.max(sent_offset).alias("last_offset"),
    )


def topic_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write complete candles from stream topics, quarantine invalid records, and return the rejection reasons."""
    topic_records = _read_topic_records(spark, data_dir, spread=True)
    _, rejected_records = screen_records(
        topic_records, out_dir or make_unique_path(spark, "topic-quarantine")
    )
    return rejected_records.select(*RECORD_KEY, "reason", "readable_fields")


def topic_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every topic partition with its series, offsets, size and time range."""
    return records.build_topic_catalog(_read_topic_records(spark, data_dir))


def ordered_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: int | None = None,
) -> DataFrame:
    """Write each topic's records in append order (at most ``first``, if set) and return their sequence numbers."""
    ordered_records = records.replay(
        _read_topic_records(spark, data_dir), first
    ).sortWithinPartitions("topic", "replay_no")
    saved_records = save(
        ordered_records, out_dir or make_unique_path(spark, "ordered-replay")
    )
    return saved_records.select(
        "topic",
        "replay_no",
        "partition_no",
        "msg_offset",
        "appended_at",
        _payload_bytes(),
    )


def topic_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a compacted copy of the topics, dropping superseded records, and return its contents."""
    compacted_records = records.compact(
        _read_topic_records(spark, data_dir, spread=True)
    )
    saved_records = save(
        compacted_records, out_dir or make_unique_path(spark, "topic-compaction")
    )
    return saved_records.select(*RECORD_KEY, "open_time", "superseded")


def message_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in each topic's free-form messages over time to detect schema drift."""
    return records.profile_schema(
        read_table(spark, data_dir, "outbound_messages", spread=True)
    )


def _read_topic_records(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "topic_records", spread)


def _payload_bytes() -> Column:
    return length("payload").alias("payload_bytes")
