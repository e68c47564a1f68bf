"""Streaming jobs that consume topics: built-in and custom analyses, archiving, schemaless tailing and fan-out."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from candleworks import storage
from candleworks.jobs.analysis_table import AnalysisTable
from candleworks.jobs.average_table import AverageTable
from candleworks.operators.analyses import (
    MOVING_AVERAGE,
    SIMPLE,
    Analysis,
    get_analysis,
)
from candleworks.operators.averages import DEFAULT_WINDOW_SIZE
from candleworks.operators.payloads import (
    REVISION_ORDER_SCHEMA,
    parse_candle_revisions,
    parse_close_revisions,
    parse_json_values,
)
from candleworks.operators.registry import active_periods
from candleworks.operators.subscribers import connected_periods
from candleworks.schemas import RECORD_KEY, TOPIC_RECORDS_SCHEMA
from candleworks.sources.results import ResultSink
from candleworks.storage import checkpoint, run_concurrently
from candleworks.streaming.job import StreamJob

_JSON_VALUE_SCHEMA = "topic string, partition_no int, msg_offset bigint, json_kind string, key_count int, value_json string"


@dataclass
class TopicAnalysisJob(StreamJob):
    """Incrementally updates a built-in analysis of candle topics, in a query named ``<job_name>-<analysis_type>``.

    After each batch, the sink receives the new and corrected results: ``topic, candles, priced, average`` for
    ``simple``, and ``topic, open_time, close_price, moving_average`` for ``moving_average``. Revisions can
    arrive arbitrarily late, so candles are stored in a table rather than in streaming state.
    """

    name = "topic-analysis"

    job_name: str
    sink: ResultSink
    analysis_type: str = SIMPLE
    window_size: int = DEFAULT_WINDOW_SIZE

    def __post_init__(self):
        get_analysis(self.analysis_type)
        self._moving = self.analysis_type == MOVING_AVERAGE
        window_size = self.window_size if self._moving else 1
        self.table = AverageTable(
            self.spark,
            f"{self.folder}/state",
            window_size,
            ["topic"],
            REVISION_ORDER_SCHEMA,
        )

    @property
    def query_name(self) -> str:
        return f"{self.job_name}-{self.analysis_type}"

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return self.each_batch(parse_close_revisions(records), self._update)

    def _update(self, revisions: DataFrame, token: str) -> None:
        changes = self.table.merge(revisions, token)
        if self._moving:
            self.sink(
                changes.select("topic", "open_time", "close_price", "moving_average"),
                token,
            )
        else:
            self.sink(self.table.plain_averages(changed_by=token), token)


@dataclass
class CustomTopicAnalysisJob(StreamJob):
    """Keeps a user-supplied analysis of each topic's candles up to date, in a query named ``job_name``.

    The analysis receives a batch DataFrame with ``topic`` and the eleven candle fields. After each batch, the sink
    receives the changes described in :meth:`AnalysisTable.merge`.
    """

    name = "custom-topic-analysis"

    job_name: str
    analysis: Analysis
    sink: ResultSink
    parameters: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        self._table = AnalysisTable(
            self.spark,
            f"{self.folder}/state",
            self._analyse,
            ["topic"],
            REVISION_ORDER_SCHEMA,
        )

    @property
    def query_name(self) -> str:
        return self.job_name

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return self.each_batch(parse_candle_revisions(records), self._update)

    def _update(self, revisions: DataFrame, token: str) -> None:
        self.sink(self._table.merge(revisions, token), token)

    def _analyse(self, candles: DataFrame) -> DataFrame:
        return self.analysis(candles.drop("revision"), **self.parameters)


class TopicArchiveJob(StreamJob):
    """Archives raw records exactly once to a Parquet table, preserving them beyond the broker's retention period."""

    name = "topic-archive"

    def writer(self, records: DataFrame) -> DataStreamWriter:
        return records.writeStream.format("parquet").option(
            "path", f"{self.folder}/records"
        )

    def records(self) -> DataFrame:
        if not storage.exists(self.spark, f"{self.folder}/records"):
            return storage.create_empty_df(self.spark, TOPIC_RECORDS_SCHEMA)
        return self.spark.read.schema(TOPIC_RECORDS_SCHEMA).parquet(
            f"{self.folder}/records"
        )


@dataclass
class TopicTailJob(StreamJob):
    """Emits each record's topic, partition, offset and JSON value, and quarantines payloads that are not valid JSON.

    Each batch's values are written to ``sink``, or to the ``values`` table if no sink is configured.
    """

    name = "topic-tail"

    sink: ResultSink | None = None

    def __post_init__(self):
        self.values = self.batch_folder("values", _JSON_VALUE_SCHEMA)
        self.quarantine = self.batch_folder("quarantine", TOPIC_RECORDS_SCHEMA)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        parsed = parse_json_values(records).withColumn(
            "payload", when(isnull("json_kind"), col("payload"))
        )
        return self.each_batch(parsed, self._split)

    def _split(self, batch: DataFrame, token: str) -> None:
        parsed = checkpoint(batch)
        values = parsed.where(isnotnull("json_kind")).select(
            *RECORD_KEY, "json_kind", "key_count", "value_json"
        )
        run_concurrently(
            self.spark,
            lambda: (self.sink or self.values.append)(values, token),
            lambda: self.quarantine.append(parsed.where(isnull("json_kind")), token),
        )


@dataclass
class SubscriberFanOutJob(StreamJob):
    """Fans out each record of an active stream to all subscribers connected when it was appended.

    The sources are the records stream and the static command and subscriber event tables. The tables are
    indexed once per start and must cover the time range of the records that the run will read. For streaming
    control inputs, see :class:`~candleworks.streaming.service.FeedServiceJob`.
    """

    name = "live-broadcast"

    def __post_init__(self):
        self.deliveries = self.batch_folder(
            "deliveries", f"{TOPIC_RECORDS_SCHEMA}, subscriber_id string"
        )

    def writer(
        self, records: DataFrame, commands: DataFrame, events: DataFrame
    ) -> DataStreamWriter:
        active_index, connected_index = run_concurrently(
            self.spark,
            lambda: active_periods(commands),
            lambda: connected_periods(events),
        )

        def deliver(batch: DataFrame, token: str) -> None:
            self.deliveries.append(
                connected_index.match(
                    active_index.match(batch, "appended_at"), "appended_at"
                ),
                token,
            )

        return self.each_batch(records, deliver)
