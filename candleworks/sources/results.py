"""Sinks for analysis results. A sink takes one batch of rows and its idempotency token."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from candleworks.functions.names import result_topic
from candleworks.operators.payloads import to_json_payload, parse_json_payload
from candleworks.operators.revisions import get_latest_per_key
from candleworks.schemas import RETRACTED
from candleworks.sources.outputs import save
from candleworks.sources.topics import PublishBatch, TopicStore

ResultSink = Callable[[DataFrame, str | None], object]


def console_sink(results: DataFrame, token: str | None = None) -> None:
    """Print each row as a line of JSON, fetching one partition at a time."""
    for (line,) in results.select(
        to_json_payload("*").cast("string")
    ).toLocalIterator():
        print(line, flush=True)


def create_folder_sink(path: str) -> ResultSink:
    """Create a sink that idempotently appends each batch to the Parquet table at ``path``."""
    return lambda results, token: save(results, path, token)


def topic_sink(topic_store: TopicStore, analysis_type: str) -> ResultSink:
    """Create a sink that publishes rows as JSON to ``analysis-<type>-<topic>``, ordered by ``open_time`` if present.

    A retraction is published before the row that replaces it, so the last record always reflects the current state.
    """

    def publish(results: DataFrame, token: str | None) -> None:
        fields = [name for name in results.columns if name != "topic"]
        order_cols = ["open_time"] if "open_time" in fields else fields
        output_df = results.withColumn("topic", result_topic(analysis_type))
        if RETRACTED in fields:
            output_df = output_df.withColumn("_holds", ~col(RETRACTED))
            order_cols = ["_holds", *order_cols]
        topic_store.publish(
            PublishBatch(output_df, to_json_payload(*fields), order_cols), token
        )

    return publish


def get_latest_results(
    records_df: DataFrame, schema: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Parse result topic records and return the latest result per ``result_topic`` and ``keys``."""
    parsed_df = parse_json_payload(
        records_df.select("topic", "msg_offset", "payload"), schema
    ).drop("payload")
    latest_df = get_latest_per_key(parsed_df, ["topic", *keys], ["msg_offset"])
    return latest_df.drop("msg_offset").withColumnRenamed("topic", "result_topic")
