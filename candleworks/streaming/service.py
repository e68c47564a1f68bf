"""Jobs that also stream their control inputs, so changes take effect without a restart."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from candleworks.functions.names import DEFAULT_PREFIX, stream_id
from candleworks.operators import feed, registry
from candleworks.operators.payloads import (
    to_candle_payload,
    json_frame,
    parse_json_values,
)
from candleworks.operators.periods import PeriodIndex
from candleworks.operators.skew import lookup_join
from candleworks.operators.subscribers import JOIN, session_periods
from candleworks.schemas import RECORD_KEY, TOPIC_RECORDS_SCHEMA
from candleworks.sources.results import ResultSink
from candleworks.sources.topics import ParquetTopicStore, PublishBatch, TopicStore
from candleworks.storage import checkpoint, run_concurrently
from candleworks.streaming.job import StreamJob
from candleworks.streaming.order import HighWaterMark, ConnectionTracker

_CONSUMER_SCHEMA = "join_event_id bigint, subscriber_id string"
FRAME_SCHEMA = f"{_CONSUMER_SCHEMA}, topic string, partition_no int, msg_offset bigint, frame string"


@dataclass
class FeedServiceJob(StreamJob):
    """Runs the feed service as a single job over the response, command and subscriber event streams.

    A poll's valid entries are published and delivered to each connected subscriber if its stream is active at poll
    time. On equal timestamps, commands apply before events. Subscribers cannot join a stream before it starts. A poll
    that arrives after newer commands or events is still processed, using the stream state they produced.
    """

    name = "controlled-feed"

    topics: TopicStore | None = None
    prefix: str = DEFAULT_PREFIX

    def __post_init__(self):
        self.topics = self.topics or ParquetTopicStore(
            self.spark, f"{self.folder}/topics"
        )
        self.registry = self.keyed_table(
            "registry", registry.REGISTRY_SCHEMA, ["stream_id"]
        )
        self.polls = self.keyed_table(
            "polls",
            "poll_id bigint, polled_at timestamp, topic string, status string, subscribers bigint",
            ["poll_id"],
            feed.poll_week(),
        )
        self.deliveries = self.batch_folder(
            "deliveries",
            "poll_id bigint, entry_index int, topic string, subscriber_id string, payload binary",
        )
        self.quarantine = self.batch_folder("quarantine", feed.REJECTS_SCHEMA)
        self._commands, self._connections = HighWaterMark(
            self, "stream_commands"
        ), ConnectionTracker(self)

    def writer(
        self, responses: DataFrame, commands: DataFrame, events: DataFrame
    ) -> DataStreamWriter:
        return self.each_batch_of([responses, commands, events], self._serve)

    def _serve(
        self, responses: DataFrame, commands: DataFrame, events: DataFrame, token: str
    ) -> None:
        (command_log, sessions), polls = run_concurrently(
            self.spark,
            lambda: self._apply_control(commands, events, token),
            lambda: self._new_polls(responses, token),
        )
        poll_times = polls.select("poll_id", "polled_at", "topic")

        def lookup_at_poll_time(periods: PeriodIndex, column: str) -> DataFrame:
            return checkpoint(
                periods.match(poll_times, "polled_at").select("poll_id", column)
            )

        statuses, recipients = run_concurrently(
            self.spark,
            lambda: lookup_at_poll_time(registry.status_periods(command_log), "status"),
            lambda: lookup_at_poll_time(session_periods(sessions), "subscriber_id"),
        )
        active_polls = lookup_join(
            polls,
            statuses.where(col("status") == registry.ACTIVE),
            ["poll_id"],
            "left_semi",
        )
        decoded = checkpoint(feed.decode(active_polls))
        candles = feed.sound(decoded)
        messages = PublishBatch(
            candles,
            to_candle_payload(),
            feed.ENTRY_ORDER,
            headers=feed.ENTRY_ORDER,
            lanes=["poll_id"],
        )
        deliveries = lookup_join(candles, recipients, ["poll_id"]).withColumn(
            "payload", to_candle_payload()
        )
        subscriber_counts = recipients.groupBy("poll_id").agg(
            count("*").alias("subscribers")
        )
        poll_summary = poll_times.join(statuses, "poll_id", "left").join(
            subscriber_counts, "poll_id", "left"
        )
        run_concurrently(
            self.spark,
            lambda: self.topics.publish(messages, token),
            lambda: self.deliveries.append(deliveries, token),
            lambda: self.quarantine.append(feed.select_rejects(decoded), token),
            lambda: self.polls.upsert(
                poll_summary.fillna({"status": "unknown", "subscribers": 0}), token
            ),
        )

    def _new_polls(self, responses: DataFrame, token: str) -> DataFrame:
        new_polls = feed.deduplicate_polls(responses).join(
            self.polls.read_around(responses, token), "poll_id", "left_anti"
        )
        return checkpoint(new_polls.withColumn("topic", stream_id(prefix=self.prefix)))

    def _apply_control(
        self, commands: DataFrame, events: DataFrame, token: str
    ) -> tuple[DataFrame, DataFrame]:
        """Apply commands to the registry and events to the open sessions, and return the command log and sessions."""
        new_commands = self._commands.advance(checkpoint(commands), token).distinct()
        command_log = checkpoint(
            registry.registry_to_commands(self.registry.read(token)).unionByName(
                new_commands
            )
        )
        affected_log = lookup_join(
            command_log,
            new_commands.select("stream_id").distinct(),
            ["stream_id"],
            "left_semi",
        )
        self.registry.upsert(registry.registry(affected_log), token)
        events = checkpoint(events)
        rejected = registry.find_unknown_stream_connections(
            events.where(col("kind") == JOIN), command_log
        ).select("event_id")
        accepted = checkpoint(events.distinct().join(rejected, "event_id", "left_anti"))
        return command_log, self._connections.advance(accepted, token)


@dataclass
class MultiConsumerTailJob(StreamJob):
    """Tails topics for multiple consumers, reading the topic record and subscriber event streams.

    A join event subscribes a consumer, identified by ``join_event_id``, to the event's topic. After each batch, the
    sink receives ``FRAME_SCHEMA`` rows for the records appended while each consumer was subscribed. Payloads that
    are not valid JSON are quarantined per consumer instead.
    """

    name = "tail-consumers"

    sink: ResultSink

    def __post_init__(self):
        self.quarantine = self.batch_folder(
            "quarantine", f"{_CONSUMER_SCHEMA}, {TOPIC_RECORDS_SCHEMA}"
        )
        self._connections = ConnectionTracker(self)

    def writer(self, records: DataFrame, events: DataFrame) -> DataStreamWriter:
        return self.each_batch_of([records, events], self._send)

    def _send(self, records: DataFrame, events: DataFrame, token: str) -> None:
        consumer_periods = session_periods(
            self._connections.advance(checkpoint(events), token)
        )
        matched = consumer_periods.match(records, "appended_at")
        is_malformed = isnull("frame")
        parsed = parse_json_values(matched).select(
            *matched.columns, json_frame().alias("frame")
        )
        parsed = checkpoint(
            parsed.withColumn("payload", when(is_malformed, col("payload")))
        )
        frames = parsed.where(~is_malformed).select(
            "join_event_id", "subscriber_id", *RECORD_KEY, "frame"
        )
        run_concurrently(
            self.spark,
            lambda: self.sink(frames, token),
            lambda: self.quarantine.append(parsed.where(is_malformed), token),
        )
