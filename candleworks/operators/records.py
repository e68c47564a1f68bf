"""Topic cataloging, replay and compaction, and schema profiling of free-form messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from candleworks.functions.json_text import is_object, top_level_fields
from candleworks.functions.names import DEFAULT_PREFIX, parse_series_topic
from candleworks.operators.payloads import revision_order, parse_candles
from candleworks.operators.skew import lookup_join
from candleworks.operators.timeline import Timeline, position
from candleworks.schemas import APPEND_ORDER
from candleworks.storage import checkpoint


def build_topic_catalog(records: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Return each topic partition's offsets, size and time range, with the series parsed from the topic name."""
    partition_stats = records.groupBy("topic", "partition_no").agg(
        count("*").alias("records"),
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("next_offset"),
        coalesce(F.sum(length("payload")), lit(0)).alias("payload_bytes"),
        F.min("appended_at").alias("first_appended_at"),
        F.max("appended_at").alias("last_appended_at"),
    )
    series_cols = (
        column.alias(name) for name, column in parse_series_topic(prefix=prefix).items()
    )
    return partition_stats.select(
        "topic", "partition_no", *series_cols, *partition_stats.columns[2:]
    )


def replay(records: DataFrame, limit: int | None = None) -> DataFrame:
    """Add ``replay_no``, which interleaves a topic's partitions by time; optionally keep the first ``limit`` per topic."""
    numbered = (
        Timeline.of(records, ["topic"], APPEND_ORDER).running(replay_no=position()).rows
    )
    return numbered if limit is None else numbered.where(col("replay_no") <= limit)


def compact(records: DataFrame) -> DataFrame:
    """Keep the latest record per candle, with a count of ``superseded`` records. Non-candle records are all kept."""
    non_candle_key = when(isnull("open_time"), struct("partition_no", "msg_offset"))
    value_cols = [name for name in records.columns if name != "topic"]
    latest_records = (
        parse_candles(records, ())
        .groupBy("topic", "open_time", non_candle_key)
        .agg(
            max_by(struct(*value_cols), revision_order(records)).alias("last"),
            (count("*") - 1).alias("superseded"),
        )
    )
    return latest_records.select("topic", "last.*", "open_time", "superseded")


def profile_schema(messages: DataFrame) -> DataFrame:
    """Return the frequency and time range of each top-level field and JSON type, per topic."""
    content = col("content_json")
    fields = messages.where(is_object(content)).select(
        "topic",
        "sent_at",
        posexplode_outer(top_level_fields(content)).alias("index", "field"),
    )
    # Count each message once toward its topic total: at its first field, or at the null row of an empty object.
    field_stats = checkpoint(
        fields.groupBy("topic", "field.field_name", "field.json_kind").agg(
            count("*").alias("messages"),
            count_if(coalesce("index", lit(0)) == 0).alias("first_fields"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    topic_totals = field_stats.groupBy("topic").agg(
        F.sum("first_fields").alias("topic_messages")
    )
    return lookup_join(
        field_stats.where(isnotnull("field_name")), topic_totals, ["topic"]
    ).select(
        "topic",
        "field_name",
        "json_kind",
        "messages",
        (col("messages") / col("topic_messages")).alias("share"),
        "first_sent_at",
        "last_sent_at",
    )
