"""Streaming jobs that consume candle revisions."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, isnotnull, isnull, lit, row_number, when
from pyspark.sql.streaming import DataStreamWriter

from candleworks.functions.columns import with_column_no_pushdown
from candleworks.functions.intervals import storage_partition
from candleworks.functions.names import DEFAULT_PREFIX, stream_id
from candleworks.jobs.analysis_table import AnalysisTable
from candleworks.operators.analyses import Analysis
from candleworks.operators.averages import (
    DEFAULT_WINDOW_SIZE,
    full_window_mean,
    validate_window_size,
)
from candleworks.operators.indicators import (
    DEFAULT_PERIOD,
    RSI_STATE_SCHEMA,
    compute_incremental_rsi,
)
from candleworks.operators.payloads import to_candle_payload
from candleworks.operators.revisions import (
    detect_candle_changes,
    revision_deadline,
    get_latest_per_key,
)
from candleworks.operators.timeline import Timeline
from candleworks.schemas import (
    CANDLE_SCHEMA,
    CANDLE_KEY,
    CANDLE_REVISIONS_SCHEMA,
    RETRACTED,
    SERIES_KEY,
)
from candleworks.sources.outputs import BatchAppendTable
from candleworks.sources.results import ResultSink
from candleworks.sources.topics import ParquetTopicStore, PublishBatch, TopicStore
from candleworks.storage import checkpoint, run_concurrently
from candleworks.streaming.deadlines import DeadlineJob, DeadlinePredicate
from candleworks.streaming.job import StreamJob

_CLOSE_PRICE_SCHEMA = (
    "symbol string, interval_code string, open_time timestamp, close_price double"
)


class CandleFinalizationJob(DeadlineJob):
    """Emits each candle's latest revision once, two intervals after it closes, and quarantines late revisions."""

    name = "final-candles"
    input_schema = CANDLE_REVISIONS_SCHEMA
    held_schema = (
        f"symbol string, interval_code string, {CANDLE_SCHEMA}, revision bigint"
    )

    @cached_property
    def candles(self) -> BatchAppendTable:
        return self.batch_folder("candles", self.held_schema)

    def dated(self, revisions: DataFrame) -> DataFrame:
        with_deadline = with_column_no_pushdown(
            revisions, "deadline", revision_deadline()
        )
        return with_deadline.withColumn(
            "reason", when(isnull("deadline"), "not_a_candle")
        )

    def hold(self, pending: DataFrame, incoming: DataFrame) -> DataFrame:
        return get_latest_per_key(
            pending.unionByName(incoming.select(*pending.columns)),
            CANDLE_KEY,
            ["revision"],
        )

    def emit(self, buffered: DataFrame, is_due: DeadlinePredicate, token: str) -> None:
        self.deliver(buffered.where(is_due("deadline")).drop("deadline"), token)

    def deliver(self, finalized: DataFrame, token: str) -> None:
        """Write a batch of finalized candles. Subclasses override this to change the output."""
        self.candles.append(finalized, token)


@dataclass
class CandleAnalysisJob(CandleFinalizationJob):
    """Runs a user-supplied analysis, unmodified, on the stream of finalized candles.

    The sink receives the changes described in :meth:`AnalysisTable.merge`. With ``candle_by_candle``, the
    analysis is treated as stateless: no history is stored and no results are retracted.
    """

    name = "live-analysis"

    analysis: Analysis
    sink: ResultSink
    parameters: Mapping[str, object] = field(default_factory=dict)
    candle_by_candle: bool = False

    def __post_init__(self):
        self._analyse = partial(self.analysis, **self.parameters)
        self._table = AnalysisTable(
            self.spark, f"{self.folder}/state", self._analyse, SERIES_KEY
        )

    def deliver(self, finalized: DataFrame, token: str) -> None:
        if self.candle_by_candle:
            self.sink(self._analyse(finalized).withColumn(RETRACTED, lit(False)), token)
        else:
            self.sink(self._table.merge(finalized, token), token)


@dataclass
class IndicatorJob(CandleFinalizationJob):
    """Appends the moving average and relative strength index (RSI) of each candle as it is finalized.

    Candles are finalized in order within a series. Each micro-batch resumes from the previous one's trailing rows
    using the batch operators, so a series that fills a whole micro-batch is still distributed across many tasks.
    """

    name = "live-indicators"

    window_size: int = DEFAULT_WINDOW_SIZE
    period: int = DEFAULT_PERIOD

    def __post_init__(self):
        validate_window_size(self.window_size)
        self.results = self.batch_folder(
            "results", f"{_CLOSE_PRICE_SCHEMA}, moving_average double, rsi double"
        )
        self._tails = self.batch_folder(
            "state", f"{_CLOSE_PRICE_SCHEMA}, rsi_state {RSI_STATE_SCHEMA}, recency int"
        )

    def deliver(self, finalized: DataFrame, token: str) -> None:
        candles = finalized.select(*CANDLE_KEY, "close_price")
        if candles.isEmpty():
            return
        is_new = isnull("recency")
        state = self._tails.latest(token)
        averaged = Timeline.of(
            state.unionByName(candles, allowMissingColumns=True),
            SERIES_KEY,
            ["open_time"],
        ).trailing(
            self.window_size - 1,
            lambda window: {
                "moving_average": full_window_mean(
                    "close_price", window, self.window_size
                )
            },
        )
        rsi_input = averaged.where(is_new | (col("recency") == 1))
        results = checkpoint(
            compute_incremental_rsi(rsi_input, self.period).where(is_new)
        )

        # Spark pushes the rank filter down as a per-task limit before the shuffle.
        recency_window = Window.partitionBy(*SERIES_KEY).orderBy(desc("open_time"))
        history = state.unionByName(results, allowMissingColumns=True)
        ranked = history.withColumn("recency", row_number().over(recency_window))
        run_concurrently(
            self.spark,
            lambda: self.results.append(results, token),
            lambda: self._tails.append(
                ranked.where(col("recency") <= self.window_size), token
            ),
        )


@dataclass
class CandleChangeCaptureJob(StreamJob):
    """Publishes a revision to ``changes-<stream id>`` only if the candle is new or its values have changed.

    Revisions can arrive arbitrarily late, so each candle's latest revision is stored in a table, not streaming state.
    """

    name = "candle-changes"

    topics: TopicStore | None = None
    prefix: str = DEFAULT_PREFIX

    def __post_init__(self):
        self.topics = self.topics or ParquetTopicStore(
            self.spark, f"{self.folder}/topics"
        )
        partition = storage_partition("open_time", "interval_code")
        self._greatest = self.keyed_table(
            "state", CANDLE_REVISIONS_SCHEMA, CANDLE_KEY, partition
        )

    def writer(self, revisions: DataFrame) -> DataStreamWriter:
        return self.each_batch(revisions.where(isnotnull("open_time")), self._publish)

    def _publish(self, revisions: DataFrame, token: str) -> None:
        stored = self._greatest.read_around(revisions, before=token)
        matched = checkpoint(
            stored.join(
                revisions.select(*CANDLE_KEY).distinct(), list(CANDLE_KEY), "left_semi"
            )
        )
        combined = revisions.withColumn("arriving", lit(True)).unionByName(
            matched, allowMissingColumns=True
        )

        def publish_changes() -> None:
            changes = checkpoint(detect_candle_changes(combined).where("arriving"))
            with_topic = changes.withColumn(
                "topic", stream_id(prefix=f"changes-{self.prefix}")
            )
            payload = to_candle_payload("revision", *SERIES_KEY, "change_kind")
            self.topics.publish(
                PublishBatch(with_topic, payload, ["received_at", "revision"]), token
            )

        updates = get_latest_per_key(combined, CANDLE_KEY, ["revision"]).where(
            "arriving"
        )
        run_concurrently(
            self.spark, publish_changes, lambda: self._greatest.upsert(updates, token)
        )
