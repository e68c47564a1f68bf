"""Kafka and file-based topic stores with a common interface and record schema.

A record has ``topic, partition_no, msg_offset, appended_at, msg_key, payload`` and string ``headers``.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    create_map,
    current_timestamp,
    lit,
    map_entries,
    map_from_entries,
    try_element_at,
)

from candleworks.operators.skew import lookup_join
from candleworks.operators.timeline import Timeline, position
from candleworks.schemas import TOPIC_RECORDS_SCHEMA
from candleworks.sources.outputs import BatchAppendTable
from candleworks.sources.tables import stream_files

RECORD_SCHEMA = f"{TOPIC_RECORDS_SCHEMA}, headers map<string, string>"
BROKER_SCHEME = "kafka://"

# Producer settings: five retries with a 1 s backoff, a 10 s request timeout and a 30 s delivery timeout.
PRODUCER_OPTIONS = {
    "kafka.retries": "5",
    "kafka.retry.backoff.ms": "1000",
    "kafka.request.timeout.ms": "10000",
    "kafka.delivery.timeout.ms": "30000",
}


@dataclass(frozen=True)
class PublishBatch:
    """Rows to publish to their ``topic``, sorted by ``order``, with the ``headers`` columns as record headers.

    The payload is an expression so that it is serialized after the shuffle, which reduces the data shuffled.
    Delivery order to a broker is not guaranteed between rows with different values in the ``lanes`` columns.
    """

    rows: DataFrame
    payload: Column
    order: Sequence[str]
    headers: Sequence[str] = ()
    lanes: Sequence[str] = ()

    def header_map(self) -> Column:
        key_value_exprs = (
            expr
            for name in self.headers
            for expr in (lit(name), col(name).cast("string"))
        )
        return create_map(*key_value_exprs).cast("map<string, string>")


class TopicStore(Protocol):
    def publish(self, batch: PublishBatch, token: str | None = None) -> None:
        """Append the batch to its topics. ``token`` identifies the batch across retries."""

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        """Read all records from the given topics, or from every topic by default."""

    def stream(
        self, topics: Sequence[str] = (), since: datetime | None = None
    ) -> DataFrame:
        """Stream the same records as :meth:`read`, starting from the earliest record or from ``since``."""


def open_topics(spark: SparkSession, address: str) -> TopicStore:
    """Open the topic store at ``kafka://host:port[,host:port]``, a ``*.parquet`` archive or any other folder."""
    if address.startswith(BROKER_SCHEME):
        return KafkaTopicStore(spark, address.removeprefix(BROKER_SCHEME))
    return (
        ArchiveTopicStore(spark, address)
        if address.endswith(".parquet")
        else ParquetTopicStore(spark, address)
    )


def header(name: str, data_type: str) -> Column:
    """Extract a record header as a column of the same name, cast to ``data_type``."""
    return try_element_at("headers", lit(name)).cast(data_type).alias(name)


def filter_records(
    df: DataFrame, topics: Sequence[str] = (), since: datetime | None = None
) -> DataFrame:
    """Keep records in ``topics`` that were appended at or after ``since``. Both filters are optional."""
    if topics:
        df = df.where(col("topic").isin(*topics))
    return df if since is None else df.where(col("appended_at") >= lit(since))


class ParquetTopicStore:
    """Parquet-backed topic store. Each token is published exactly once, and offsets are contiguous from 0.

    The topic is a data column rather than a partition column. Files are sorted by it, so reading one topic skips
    the rest, while many small topics share a few files and a large topic is split across many.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.records = BatchAppendTable(spark, f"{path}/records", RECORD_SCHEMA)
        self._ends = BatchAppendTable(
            spark, f"{path}/offsets", "topic string, next_offset bigint"
        )

    def publish(self, batch: PublishBatch, token: str | None = None) -> None:
        if self.records.find(token):
            return
        numbered_df = (
            Timeline.of(batch.rows, ["topic"], batch.order)
            .running(msg_offset=position())
            .rows
        )
        offset = col("msg_offset") - 1
        if self.records.batches():
            numbered_df = lookup_join(
                numbered_df, self._next_offsets(), ["topic"], "left"
            )
            offset += coalesce("next_offset", lit(0))
        record_cols = {
            "partition_no": lit(0),
            "msg_offset": offset,
            "appended_at": current_timestamp(),
            "msg_key": lit(None).cast("binary"),
            "payload": batch.payload,
            "headers": batch.header_map(),
        }
        self.records.append(numbered_df.withColumns(record_cols), token)

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        return filter_records(self.records.read(), topics)

    def stream(
        self, topics: Sequence[str] = (), since: datetime | None = None
    ) -> DataFrame:
        """Stream records at least once, like Kafka. A crash mid-commit can duplicate a record at the same offset."""
        records_df = stream_files(
            self.records.spark, f"{self.records.path}/*", RECORD_SCHEMA
        )
        return filter_records(records_df, topics, since)

    def _next_offsets(self) -> DataFrame:
        """Update and return the end offsets. Each publish does this first, so only the latest batch needs merging."""
        new_offsets_df = self.records.latest().select(
            "topic", (col("msg_offset") + 1).alias("next_offset")
        )
        all_offsets_df = self._ends.latest().union(new_offsets_df)
        end_offsets_df = all_offsets_df.groupBy("topic").agg(
            F.max("next_offset").alias("next_offset")
        )
        return self._ends.read(
            [self._ends.append(end_offsets_df, token=str(len(self.records.batches())))]
        )


@dataclass(frozen=True)
class ArchiveTopicStore:
    """Read-only topic store backed by a plain Parquet table of records."""

    spark: SparkSession
    path: str

    def publish(self, batch: PublishBatch, token: str | None = None) -> None:
        raise ValueError(f"{self.path} is an archive and takes no new records")

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        return filter_records(
            self.spark.read.schema(RECORD_SCHEMA).parquet(self.path), topics
        )

    def stream(
        self, topics: Sequence[str] = (), since: datetime | None = None
    ) -> DataFrame:
        return filter_records(
            stream_files(self.spark, self.path, RECORD_SCHEMA), topics, since
        )


class KafkaTopicStore:
    """Kafka-backed topic store using the ``spark-sql-kafka`` connector.

    Delivery is at least once. Brokers reject topic names that are non-ASCII or longer than 249 characters.
    """

    def __init__(self, spark: SparkSession, bootstrap_servers: str):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers}

    def publish(self, batch: PublishBatch, token: str | None = None) -> None:
        to_kafka(batch).write.format("kafka").options(
            **self.options, **PRODUCER_OPTIONS
        ).save()

    def read(self, topics: Sequence[str] = ()) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka")
            .options(**self.consumer_options(topics))
            .load()
        )

    def stream(
        self, topics: Sequence[str] = (), since: datetime | None = None
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.consumer_options(topics, since)
        )
        return filter_records(from_kafka(reader.load()), since=since)

    def consumer_options(
        self, topics: Sequence[str], since: datetime | None = None
    ) -> dict[str, str]:
        subscribe_options = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        start_options = {"startingOffsets": "earliest"}
        if since is not None:
            start_options = {
                "startingTimestamp": str(int(since.timestamp() * 1000)),
                "startingOffsetsByTimestampStrategy": "latest",
            }
        return {
            **self.options,
            **subscribe_options,
            **start_options,
            "includeHeaders": "true",
        }


def to_kafka(batch: PublishBatch) -> DataFrame:
    """Convert to the Kafka sink schema. Ordering is per producer, so one task sends each (topic, ``lanes``) group."""
    headers = map_entries(batch.header_map()).cast(
        "array<struct<key: string, value: binary>>"
    )
    sorted_df = batch.rows.repartition("topic", *batch.lanes).sortWithinPartitions(
        "topic", *batch.order
    )
    return sorted_df.select(
        "topic", batch.payload.alias("value"), headers.alias("headers")
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the record schema, keeping the first value of any duplicate header key."""
    headers = col("headers").cast("array<struct<key: string, value: string>>")
    header_keys = headers["key"]
    unique_headers = F.filter(
        headers,
        lambda entry, index: array_position(header_keys, entry["key"]) == index + 1,
    )
    return kafka_df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("appended_at"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
        map_from_entries(unique_headers).alias("headers"),
    )
