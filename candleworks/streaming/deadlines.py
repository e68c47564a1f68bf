"""Streaming jobs that buffer results until a deadline without silently dropping rows.

Spark's built-in watermark drops late rows without exposing them. These jobs instead merge each micro-batch with
the pending rows, so every row is either processed or quarantined with a reason. Only rows whose deadline has not
passed are retained between batches, regardless of batch size.
"""

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from candleworks.functions.times import SECOND
from candleworks.sources.outputs import BatchAppendTable
from candleworks.sources.tables import stream_ordered_batches
from candleworks.storage import checkpoint, run_concurrently
from candleworks.streaming.job import StreamJob

# Tests whether a deadline expires in the current micro-batch.
DeadlinePredicate = Callable[[Column | str], Column]

# Lower and upper bounds for all deadlines, in microseconds, with enough headroom to avoid timestamp overflow.
_START_OF_TIME, _END_OF_TIME = -(2**62), 2**62

_CLOCK_MARKER = -1


@dataclass
class DeadlineJob(StreamJob):
    """A job with a custom watermark: the slowest source's latest ``received_at``, minus ``patience_seconds``.

    The watermark tracks arrival time rather than event time, so one job can handle both minute and monthly candles,
    and a future-dated row cannot make other rows late. An out-of-order row is accepted as long as the watermark has
    not reached its deadline. Raising ``patience_seconds`` tolerates more lateness but delays results equally.
    """

    # Output schemas of :meth:`dated` and :meth:`hold` respectively, excluding ``deadline`` and ``reason``.
    input_schema: ClassVar[str]
    held_schema: ClassVar[str]

    patience_seconds: float = field(default=1, kw_only=True)

    @abstractmethod
    def dated(self, *batches: DataFrame) -> DataFrame:
        """Add a ``deadline`` to the source rows, and a ``reason`` to those that are invalid regardless of lateness."""

    @abstractmethod
    def hold(self, pending: DataFrame, incoming: DataFrame) -> DataFrame:
        """Merge the pending rows with the on-time incoming rows, aggregating or deduplicating where possible."""

    @abstractmethod
    def emit(self, buffered: DataFrame, is_due: DeadlinePredicate, token: str) -> None:
        """Write the results whose deadlines expire in this batch."""

    def held_until(self) -> Column:
        """Return the last deadline for which a buffered row must be retained."""
        return col("deadline")

    def writer(self, *sources: DataFrame) -> DataStreamWriter:
        ticks = self.spark.readStream.schema("received_at timestamp").parquet(
            f"{self.folder}/ticks/*.parquet"
        )
        return self.each_batch_of([ticks, *sources], self._step)

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows. The ``reason`` is ``late`` for rows received at or after their deadline,
        ``missed`` for rows received on time but ingested after it expired, or a job-specific value.
        """
        return self._aside.read()

    def advance_clock(self, timestamp: datetime | Column) -> None:
        """Mark all input received before ``timestamp`` as complete, so an idle source does not stall the watermark."""
        tick = self.spark.range(1, numPartitions=1).select(
            lit(timestamp).alias("received_at")
        )
        tick.write.mode("append").parquet(f"{self.folder}/ticks")

    def drain(self, *sources: DataFrame) -> None:
        """Process a bounded input and flush all pending results. Rows that arrive afterwards are quarantined."""
        self.run(*sources)
        self._run_to_the_end(*sources)

    def replay(self, data_dir: str, *table_names: str) -> None:
        """Like :meth:`drain`, for the named tables. They are read as one batch, so the same run can flush results."""
        self._run_to_the_end(
            *(
                stream_ordered_batches(self.spark, data_dir, name)
                for name in table_names
            )
        )

    def _run_to_the_end(self, *sources: DataFrame) -> None:
        self.advance_clock(timestamp_micros(lit(_END_OF_TIME)))
        self.run(*sources)

    @cached_property
    def _aside(self) -> BatchAppendTable:
        return self.batch_folder("set_aside", f"{self.input_schema}, reason string")

    @cached_property
    def _waiting(self) -> BatchAppendTable:
        return self.batch_folder("waiting", f"{self.held_schema}, deadline timestamp")

    @cached_property
    def _times(self) -> BatchAppendTable:
        return self.batch_folder("clock", "source int, micros bigint")

    def _step(self, ticks: DataFrame, *batches: DataFrame, token: str) -> None:
        prev_watermark, progress = self._read_times(ticks, batches, token)
        watermark = progress[_CLOCK_MARKER]
        deadline = unix_micros("deadline")
        late_reason = when(col("received_at") >= col("deadline"), "late").when(
            deadline <= prev_watermark, "missed"
        )
        validated = self.dated(*batches).withColumn(
            "reason", coalesce("reason", late_reason)
        )

        def buffer_and_emit() -> None:
            buffered = checkpoint(
                self.hold(
                    self._waiting.latest(token),
                    validated.where(isnull("reason")).drop("reason"),
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.emit(
                    buffered,
                    lambda ts: unix_micros(ts).between(prev_watermark + 1, watermark),
                    token,
                ),
                lambda: self._waiting.append(
                    buffered.where(unix_micros(self.held_until()) > watermark), token
                ),
            )

        times = create_map(
            *(lit(value) for item in progress.items() for value in item)
        ).cast("map<int, bigint>")
        times = self.spark.range(1, numPartitions=1).select(
            explode(times).alias("source", "micros")
        )
        run_concurrently(
            self.spark,
            buffer_and_emit,
            lambda: self._aside.append(validated.where(isnotnull("reason")), token),
            lambda: self._times.append(times, token),
        )

    def _read_times(
        self, ticks: DataFrame, batches: tuple[DataFrame, ...], token: str
    ) -> tuple[int, dict[int, int]]:
        """Return the previous watermark and a dict holding the new watermark and each source's latest arrival time."""
        arrivals = (
            batch.select(lit(source_id), unix_micros("received_at"), lit(None))
            for source_id, batch in enumerate([ticks, *batches], _CLOCK_MARKER)
        )
        times = reduce(
            DataFrame.union,
            arrivals,
            self._times.latest(token).withColumn("stored", col("micros")),
        )

        def max_time(column: str, source_id: int) -> Column:
            return coalesce(
                F.max(when(col("source") == source_id, col(column))),
                lit(_START_OF_TIME),
            )

        max_exprs = (
            max_time("micros", source_id)
            for source_id in range(_CLOCK_MARKER, len(batches))
        )
        prev_watermark, min_watermark, *source_times = times.agg(
            max_time("stored", _CLOCK_MARKER), *max_exprs
        ).first()
        watermark = max(
            min_watermark, min(source_times) - round(self.patience_seconds * SECOND)
        )
        return prev_watermark, {
            _CLOCK_MARKER: watermark,
            **dict(enumerate(source_times)),
        }
