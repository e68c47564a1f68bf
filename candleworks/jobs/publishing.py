"""Publish stored candles and free-form messages to topics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candleworks.functions.json_text import is_object
from candleworks.functions.names import DEFAULT_PREFIX, stream_id
from candleworks.operators.payloads import to_candle_payload
from candleworks.sources.outputs import save
from candleworks.sources.topics import PublishBatch, TopicStore
from candleworks.storage import checkpoint, run_concurrently


def publish_candles(
    revisions: DataFrame,
    topics: TopicStore,
    token: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> None:
    """Publish each candle revision to its series' topic in revision order, with ``revision`` as a header."""
    with_topic = revisions.withColumn("topic", stream_id(prefix=prefix))
    topics.publish(
        PublishBatch(
            with_topic, to_candle_payload(), order=["revision"], headers=["revision"]
        ),
        token,
    )


def publish_messages(
    messages: DataFrame,
    topics: TopicStore,
    quarantine_dir: str,
    token: str | None = None,
) -> None:
    """Publish messages that are valid JSON objects to their topics unchanged, and quarantine the rest."""
    content = col("content_json")
    flagged = checkpoint(messages.withColumn("valid", is_object(content)))
    batch = PublishBatch(
        flagged.where("valid"),
        content.cast("binary"),
        ["sent_at", "message_id"],
        headers=["message_id"],
    )
    run_concurrently(
        messages.sparkSession,
        lambda: topics.publish(batch, token),
        lambda: save(flagged.where("not valid").drop("valid"), quarantine_dir, token),
    )
