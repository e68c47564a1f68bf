"""Batch and streaming readers for the input tables at ``<data_dir>/<name>.parquet``."""

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from candleworks import storage
from candleworks.schemas import TABLE_SCHEMAS
from candleworks.settings import REPLAY_PARTITION_BYTES, get_shuffle_partitions

# Sort columns that give the order in which each table's rows reached the service.
ARRIVAL_ORDER = {
    "candle_revisions": ("received_at", "revision"),
    "topic_records": ("appended_at", "topic", "partition_no", "msg_offset"),
    "trade_ticks": ("received_at", "trade_id"),
    "feed_responses": ("poll_id",),
    "stream_commands": ("issued_at", "command_id"),
    "subscriber_events": ("happened_at", "event_id"),
    "api_requests": ("requested_at", "request_id"),
    "outbound_messages": ("sent_at", "message_id"),
    "log_entries": ("received_at", "log_id"),
}

_MIN_SPLIT_BYTES = 4 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema. Set ``spread`` to repartition small inputs before parsing every row."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(_get_table_path(data_dir, name))
    return _repartition_for_parsing(df, data_dir, name) if spread else df


def stream_files(
    spark: SparkSession, path: str, schema: str, **options: int
) -> DataFrame:
    """Stream Parquet files from ``path`` recursively, oldest first, passing ``options`` to the file source."""
    # By default Spark skips files a week older than the newest, which would drop copies with preserved timestamps.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d", **options
    )
    # Use a glob pattern so the path can be a single file, which the file source otherwise rejects.
    return reader.parquet(re.sub(r"\.parquet$", ".{parquet}", path))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Stream an archived table in size-limited micro-batches, for order-independent jobs."""
    df = stream_files(
        spark,
        _get_table_path(data_dir, name),
        TABLE_SCHEMAS[name],
        maxBytesPerTrigger=_get_max_batch_bytes(spark),
    )
    return _repartition_for_parsing(df, data_dir, name) if spread else df


def stream_ordered_batches(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table with all newly arrived files in each micro-batch, for order-dependent jobs.

    Files may hold rows in any order, so splitting them across batches could process rows out of order.
    The job's own batch operators sort the whole micro-batch, using the same code path regardless of its size.
    """
    return stream_files(spark, _get_table_path(data_dir, name), TABLE_SCHEMAS[name])


def bind_output_to_snapshot(
    spark: SparkSession, data_dir: str, name: str, out_dir: str
) -> str:
    """Bind ``out_dir`` to the table's current snapshot and return a token that identifies the snapshot.

    Intended for jobs that write a whole table once, where a rerun on different files would skip or duplicate rows.
    """
    files = sorted(read_table(spark, data_dir, name).inputFiles())
    token = hashlib.sha256(
        repr(
            (files, storage.get_size_bytes(spark, _get_table_path(data_dir, name)))
        ).encode()
    ).hexdigest()
    if any(
        not marker.endswith(token)
        for marker in storage.glob(spark, f"{out_dir}/_input/*")
    ):
        raise ValueError(
            f"{out_dir} was written from other files than {name} has now; use a new folder"
        )
    storage.leave_marker(spark, f"{out_dir}/_input/{token}")
    return token


def _get_max_batch_bytes(spark: SparkSession) -> int:
    return REPLAY_PARTITION_BYTES.of(spark) * get_shuffle_partitions(spark)


def _repartition_for_parsing(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Repartition if most cores would get no input split. Compressed JSON can be small on disk yet slow to parse."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_splits = (
        storage.get_size_bytes(df.sparkSession, _get_table_path(data_dir, name))
        / _MIN_SPLIT_BYTES
    )
    return (
        df
        if estimated_splits >= num_cores / 2
        else df.repartition(num_cores, *ARRIVAL_ORDER[name])
    )


def _get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
