"""Ingest raw exchange responses into candle topics and derive relative strength index (RSI) topics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from candleworks.functions.names import DEFAULT_PREFIX, stream_id
from candleworks.jobs.rsi_table import RsiTable
from candleworks.operators import feed, subscriptions
from candleworks.operators.indicators import DEFAULT_PERIOD
from candleworks.operators.payloads import to_candle_payload, parse_candles
from candleworks.operators.skew import SkewAwareLookup
from candleworks.schemas import SERIES_KEY
from candleworks.sources.outputs import save
from candleworks.sources.results import get_latest_results, topic_sink
from candleworks.sources.topics import (
    ParquetTopicStore,
    PublishBatch,
    TopicStore,
    header,
)
from candleworks.storage import checkpoint, run_concurrently
from candleworks.streaming.job import StreamJob

RSI = "rsi"


@dataclass
class CandleIngestJob(StreamJob):
    """Publishes each valid poll entry to its series' topic and quarantines invalid entries.

    Records preserve their order within a poll and carry ``poll_id``, ``entry_index`` and any ``labels`` as headers.
    """

    name = "candle-ingest"
    headers = feed.ENTRY_ORDER

    topics: TopicStore | None = None
    prefix: str = DEFAULT_PREFIX
    labels: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        self.topics = self.topics or ParquetTopicStore(
            self.spark, f"{self.folder}/topics"
        )
        self.quarantine = self.batch_folder("quarantine", feed.REJECTS_SCHEMA)
        self._seen = self.keyed_table(
            "state",
            "poll_id bigint, polled_at timestamp",
            ["poll_id"],
            feed.poll_week(),
        )

    def writer(self, responses: DataFrame) -> DataStreamWriter:
        return self._writer(responses, feed.decode)

    def _writer(
        self, responses: DataFrame, decode: Callable[[DataFrame], DataFrame]
    ) -> DataStreamWriter:
        labels = {name: lit(value) for name, value in self.labels.items()}

        def publish(batch: DataFrame, token: str) -> None:
            decoded = checkpoint(decode(self._new_polls(batch, token)))
            candles = feed.sound(decoded).withColumns(
                {"topic": stream_id(prefix=self.prefix), **labels}
            )
            messages = PublishBatch(
                candles,
                to_candle_payload(),
                feed.ENTRY_ORDER,
                [*self.headers, *labels],
                lanes=["poll_id"],
            )
            run_concurrently(
                self.spark,
                lambda: self.topics.publish(messages, token),
                lambda: self.quarantine.append(feed.select_rejects(decoded), token),
                lambda: self._seen.upsert(
                    decoded.select("poll_id", "polled_at").distinct(), token
                ),
            )

        return self.each_batch(responses, publish)

    def _new_polls(self, responses: DataFrame, token: str) -> DataFrame:
        """Deduplicate polls across batches. Redelivery can happen at any time, so the stored poll IDs never expire."""
        seen_polls = self._seen.read_around(responses, before=token)
        return feed.deduplicate_polls(responses).join(
            seen_polls, "poll_id", "left_anti"
        )


class SubscriptionIngestJob(CandleIngestJob):
    """Ingests only subscribed series, starting at the subscription time and capped at ``candle_limit`` per poll.

    The sources are the responses stream and the static subscriptions table. On each start, the job writes the
    started streams to ``registry`` and the rejected subscriptions to ``refused``.
    """

    name = "subscribed-ingest"
    headers = (*feed.ENTRY_ORDER, "subscription_id")

    def writer(
        self, responses: DataFrame, subscription_requests: DataFrame
    ) -> DataStreamWriter:
        accepted = SkewAwareLookup(
            subscriptions.first_per_series(subscription_requests, self.prefix),
            SERIES_KEY,
        )
        run_concurrently(
            self.spark,
            lambda: save(accepted.table, f"{self.folder}/registry"),
            lambda: save(
                subscriptions.refusals(subscription_requests, accepted.table),
                f"{self.folder}/refused",
            ),
        )

        def decode(batch: DataFrame) -> DataFrame:
            subscribed = accepted.join(batch).where(
                col("polled_at") >= col("requested_at")
            )
            return feed.decode(subscribed, keep_last=col("candle_limit"))

        return self._writer(responses, decode)


def feed_to_rsi(
    responses: DataFrame,
    folder: str,
    prefix: str = DEFAULT_PREFIX,
    period: int = DEFAULT_PERIOD,
) -> DataFrame:
    """Ingest the available responses, compute RSI for new candle records and return the latest published results.

    Only new and corrected results are published, so reruns are idempotent.
    """
    spark = responses.sparkSession
    candle_topics = ParquetTopicStore(spark, f"{folder}/topics")
    result_topics = ParquetTopicStore(spark, f"{folder}/results")
    CandleIngestJob(spark, folder, candle_topics, prefix).run(responses)

    table = RsiTable(
        spark, f"{folder}/rsi", period, "struct<poll_id: bigint, entry_index: int>"
    )
    revision = struct(header("poll_id", "bigint"), header("entry_index", "int"))
    publish = topic_sink(result_topics, RSI)
    # Each candle batch produces one result batch, so the result batch count is the offset to resume from.
    for batch in candle_topics.records.batches()[
        len(result_topics.records.batches()) :
    ]:
        revisions = parse_candles(
            candle_topics.records.read([batch]), ["close_price"]
        ).withColumn("revision", revision)
        token = str(batch.number)
        publish(table.merge(revisions, token), token)
    return get_latest_results(
        result_topics.read(),
        "open_time timestamp, close_price double, rsi double",
        ["open_time"],
    )
