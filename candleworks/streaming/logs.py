"""Streaming jobs that consume log entries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from candleworks.functions.times import MINUTE, floor_time, add_micros
from candleworks.operators import logs
from candleworks.schemas import LOG_ENTRIES_SCHEMA
from candleworks.sources.log_store import LogStore
from candleworks.storage import checkpoint, run_concurrently
from candleworks.streaming.deadlines import DeadlineJob, DeadlinePredicate
from candleworks.streaming.job import StreamJob

_ERROR_COUNT_SCHEMA = "errors bigint, entries bigint, first_error_at timestamp"


@dataclass
class LogIngestJob(StreamJob):
    """Appends valid entries of every log level to the log store and quarantines invalid entries."""

    name = "log-sink"

    def __post_init__(self):
        self.store = LogStore(self.spark, f"{self.folder}/logs")
        self.quarantine = self.batch_folder(
            "quarantine", f"{LOG_ENTRIES_SCHEMA}, reason string"
        )

    def writer(self, entries: DataFrame) -> DataStreamWriter:
        return self.each_batch(entries.withColumn("reason", logs.refusal()), self._file)

    def _file(self, batch: DataFrame, token: str) -> None:
        validated = checkpoint(batch)
        run_concurrently(
            self.spark,
            lambda: self.store.append(
                logs.complete(validated.where(isnull("reason"))), token
            ),
            lambda: self.quarantine.append(validated.where(isnotnull("reason")), token),
        )


@dataclass
class ErrorAlertJob(DeadlineJob):
    """Appends an alert for each service and tumbling window with at least ``min_errors`` errors."""

    name = "error-alerts"
    input_schema = LOG_ENTRIES_SCHEMA
    held_schema = f"service string, {_ERROR_COUNT_SCHEMA}"

    min_errors: int = 5
    window_minutes: int = 5

    def __post_init__(self):
        if min(self.min_errors, self.window_minutes) < 1:
            raise ValueError(
                "an alert needs at least 1 error and a window of at least 1 minute"
            )
        self.alerts = self.batch_folder(
            "alerts", f"service string, window_start timestamp, {_ERROR_COUNT_SCHEMA}"
        )
        self._window = self.window_minutes * MINUTE

    def dated(self, entries: DataFrame) -> DataFrame:
        window_end = add_micros(floor_time("received_at", self._window), self._window)
        return entries.withColumns(
            {"deadline": window_end, "reason": when(isnull("service"), "no_service")}
        )

    def hold(self, pending: DataFrame, incoming: DataFrame) -> DataFrame:
        increments = incoming.select(
            "service",
            "deadline",
            logs.is_error().cast("long").alias("errors"),
            lit(1).alias("entries"),
            when(logs.is_error(), col("received_at")).alias("first_error_at"),
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("errors", "entries"))
        grouped = pending.unionByName(increments).groupBy("service", "deadline")
        return grouped.agg(*sum_exprs, F.min("first_error_at").alias("first_error_at"))

    def emit(self, buffered: DataFrame, is_due: DeadlinePredicate, token: str) -> None:
        alerts = buffered.where(is_due("deadline") & (col("errors") >= self.min_errors))
        self.alerts.append(
            alerts.withColumn("window_start", add_micros("deadline", -self._window)),
            token,
        )
