"""Base class for streaming jobs, providing checkpoint and output locations and per-batch idempotency tokens."""

import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candleworks.sources.outputs import BatchAppendTable, UpsertTable
from candleworks.sources.tables import stream_ordered_batches


@dataclass
class StreamJob(ABC):
    """A streaming query that stores its checkpoint under ``folder``.

    Restarting a stopped job with the same folder resumes from that checkpoint.
    """

    name: ClassVar[str]

    spark: SparkSession
    folder: str

    @property
    def query_name(self) -> str:
        """The job name plus a hash of the folder, since Spark requires unique names for a session's active queries."""
        return f"{self.name}-{zlib.crc32(self.folder.encode()):08x}"

    @abstractmethod
    def writer(self, *sources: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer without starting it."""

    def start(self, *sources: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, e.g. ``"1 minute"``, or with ``availableNow`` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(*sources).queryName(self.query_name).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/progress")

    def run(self, *sources: DataFrame, every: str | None = None) -> None:
        """Like :meth:`start`, but block until the query terminates."""
        query = self.start(*sources, every=every)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def replay(self, data_dir: str, *table_names: str) -> None:
        """Process all available data in the named tables, regardless of how it is ordered in their files."""
        self.run(
            *(
                stream_ordered_batches(self.spark, data_dir, name)
                for name in table_names
            )
        )

    def each_batch(
        self, stream: DataFrame, write: Callable[[DataFrame, str], object]
    ) -> DataStreamWriter:
        """Call ``write(batch, token)`` per micro-batch. A retried batch gets the same idempotency token."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = (
                self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
                or self.folder
            )
            write(batch, f"{query_id}/{batch_id}")

        return stream.writeStream.foreachBatch(process_batch)

    def each_batch_of(
        self, streams: Sequence[DataFrame], write: Callable[..., object]
    ) -> DataStreamWriter:
        """Read several streams in one query and call ``write(*source_batches, token=token)`` per micro-batch."""
        aliases = [f"source_{index}" for index in range(len(streams))]
        wrapped = (
            stream.select(struct("*").alias(alias))
            for alias, stream in zip(aliases, streams)
        )
        unioned = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), wrapped
        )

        def split_and_write(batch: DataFrame, token: str) -> None:
            write(
                *(
                    batch.where(isnotnull(alias)).select(f"{alias}.*")
                    for alias in aliases
                ),
                token=token,
            )

        return self.each_batch(unioned, split_and_write)

    def batch_folder(self, output_name: str, schema: str) -> BatchAppendTable:
        """Return an append-only table under the job's folder, for use in :meth:`each_batch` callbacks."""
        return BatchAppendTable(self.spark, f"{self.folder}/{output_name}", schema)

    def keyed_table(
        self,
        output_name: str,
        schema: str,
        keys: Sequence[str],
        partition: Column | None = None,
    ) -> UpsertTable:
        """Return an upsert table under the job's folder, for use in :meth:`each_batch` callbacks."""
        return UpsertTable(
            self.spark,
            f"{self.folder}/{output_name}",
            schema,
            keys,
            partition=partition,
        )
