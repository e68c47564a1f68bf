"""Tests for streaming jobs, covering restarts, crash recovery and late data."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from candleworks import schemas, storage
from candleworks.jobs.analysis_table import materialize_changelog
from candleworks.operators import analyses, averages, indicators
from candleworks.operators.payloads import topic_candles
from candleworks.sources.log_store import LogStore
from candleworks.sources.results import create_folder_sink
from candleworks.sources.tables import stream_files
from candleworks.sources.topics import ParquetTopicStore, header
from candleworks.streaming.candles import (
    CandleChangeCaptureJob,
    CandleFinalizationJob,
    CandleAnalysisJob,
    IndicatorJob,
)
from candleworks.streaming.clients import SubscriberSessionJob
from candleworks.streaming.ingest import CandleIngestJob, feed_to_rsi
from candleworks.streaming.logs import ErrorAlertJob, LogIngestJob
from candleworks.streaming.service import FeedServiceJob, MultiConsumerTailJob
from candleworks.streaming.topic_jobs import (
    CustomTopicAnalysisJob,
    SubscriberFanOutJob,
    TopicAnalysisJob,
    TopicArchiveJob,
    TopicTailJob,
)
from candleworks.streaming.trades import (
    TradeCandleJob,
    SlidingAverageJob,
    TradeRangeCheckJob,
)
from tests.support import (
    make_arrow_table,
    assert_same_table,
    at,
    configured,
    make_candle_revision,
    collect_sorted_rows,
    table,
    collect_column_values,
)


class LandingFolder:
    """A directory of Parquet files used as a streaming source."""

    def __init__(self, spark, folder: Path, schema: str):
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def after(self, *rows):
        """Write any given rows to a new file and return a streaming DataFrame over the directory."""
        if rows:
            pq.write_table(
                make_arrow_table(self.schema, rows),
                self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            )
        return stream_files(self.spark, str(self.folder), self.schema)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda schema, name="inbox": LandingFolder(spark, tmp_path / name, schema)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def crash_and_restart(job, *sources):
    """Fail the job after a micro-batch is written but before Spark commits it, then restart the job."""
    original_each_batch = job.each_batch

    def failing_each_batch(stream_df, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return original_each_batch(stream_df, write_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(job, "each_batch", failing_each_batch)
        job.run(*sources)
    job.run(*sources)


def make_response(poll_id, closes, first_minute=0):
    entries = [
        [60_000 * minute, 1, 1, 1, close, 1, 0, 1, 1, 1, 1]
        for minute, close in enumerate(closes, first_minute)
    ]
    return poll_id, "AAA", "1m", at(), 200, json.dumps(entries)


def make_record(offset, minute, close):
    return (
        "t",
        0,
        offset,
        at(offset),
        None,
        json.dumps({"open_time": at(minute).isoformat(), "close": close}).encode(),
    )


def make_tick(trade_id, traded_seconds, received_seconds, price=1.0):
    return (
        trade_id,
        "AAA",
        at(seconds=traded_seconds),
        price,
        1.0,
        True,
        at(seconds=received_seconds),
    )


def make_log_entry(log_id, minute, service="api", level="ERROR", metadata=None):
    return log_id, at(minute), service, level, "text", None, metadata


def test_ingest_publishes_exactly_once_despite_crash_and_duplicate_polls(
    spark, inbox, folder
):
    response_source = inbox(schemas.FEED_RESPONSES_SCHEMA)
    job = CandleIngestJob(spark, folder, prefix="desk")
    job.run(
        response_source.after(make_response(2, [1, "oops", 3]), make_response(1, [1]))
    )
    crash_and_restart(
        job,
        response_source.after(
            make_response(2, [1, "oops", 3]), make_response(3, [4, None])
        ),
    )
    job.run(response_source.after(make_response(3, [4, None])))

    records_df = job.topics.read(["desk-aaa-1m"])
    published_df = records_df.select(
        "msg_offset", header("poll_id", "int"), header("entry_index", "int")
    )
    assert collect_sorted_rows(published_df) == [
        (0, 1, 0),
        (1, 2, 0),
        (2, 2, 2),
        (3, 3, 0),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "poll_id", "entry_index") == [
        (2, 1),
        (3, 1),
    ]


def test_job_with_processing_time_trigger_stays_active_and_resumes_after_stop(
    spark, inbox, folder
):
    record_source = inbox(schemas.TOPIC_RECORDS_SCHEMA)
    job = TopicArchiveJob(spark, folder)
    query = job.start(
        record_source.after(make_record(0, 0, 1.0)), every="100 milliseconds"
    )
    query.processAllAvailable()
    assert query.isActive
    query.stop()
    job.run(record_source.after(make_record(1, 0, 2.0)))
    assert collect_sorted_rows(job.records(), "msg_offset") == [(0,), (1,)]


def test_rsi_pipeline_publishes_only_new_and_corrected_results(spark, inbox, folder):
    response_source = inbox(schemas.FEED_RESPONSES_SCHEMA)
    feed_to_rsi(
        response_source.after(make_response(1, [10, 11, 13, 12, 99])), folder, period=3
    )
    results_df = feed_to_rsi(
        response_source.after(make_response(2, [12, 14, 18], first_minute=3)),
        folder,
        period=3,
    )
    assert collect_column_values(results_df, "rsi") == pytest.approx(
        [None, None, None, 75.0, 85.714286, 93.75]
    )
    assert ParquetTopicStore(spark, f"{folder}/results").read().count() == 5 + 2


def test_late_revision_replaces_previous_value_in_running_average(spark, inbox, folder):
    results_by_batch = {}

    def sink(results_df, batch_id):
        results_by_batch[batch_id] = (
            spark.streams.active[0].name,
            *collect_sorted_rows(results_df),
        )

    record_source = inbox(schemas.TOPIC_RECORDS_SCHEMA)
    job = TopicAnalysisJob(spark, folder, "desk", sink)
    job.run(
        record_source.after(
            make_record(0, 0, 1e300), make_record(1, 1, 2.0), make_record(2, 9000, 4.0)
        )
    )
    crash_and_restart(job, record_source.after(make_record(3, 0, "unreadable")))
    assert list(results_by_batch.values()) == [
        ("desk-simple", ("t", 3, 3, 1e300 / 3)),
        ("desk-simple", ("t", 3, 2, 3.0)),
    ]


def test_candle_is_emitted_once_at_its_deadline(spark, inbox, folder):
    revision_source = inbox(schemas.CANDLE_REVISIONS_SCHEMA)
    job = CandleFinalizationJob(spark, folder)
    job.run(
        revision_source.after(
            make_candle_revision(0, 1.0, 1),
            make_candle_revision(0, 5.0, 2, interval_code="1h"),
            make_candle_revision(1, 7.0, 3),
        )
    )
    assert collect_sorted_rows(job.candles.read()) == []

    on_time_revision = make_candle_revision(0, 2.0, 4, received_at=at(3, -1e-6))
    late_revision = make_candle_revision(0, 3.0, 5, received_at=at(3))
    job.run(
        revision_source.after(
            on_time_revision,
            late_revision,
            make_candle_revision(0, 4.0, 6, interval_code="2m", received_at=at(3, 1)),
        )
    )
    assert collect_sorted_rows(job.candles.read(), "revision") == [(4,)]
    assert collect_sorted_rows(job.set_aside(), "revision", "reason") == [
        (5, "late"),
        (6, "not_a_candle"),
    ]

    job.advance_clock(at(10))
    job.run(revision_source.after())
    assert collect_sorted_rows(job.candles.read(), "revision") == [(3,), (4,)]
    job.drain(
        revision_source.after(
            make_candle_revision(0, 6.0, 7, interval_code="1h", received_at=at(179))
        )
    )
    assert collect_sorted_rows(job.candles.read(), "revision") == [(3,), (4,), (7,)]


@pytest.mark.parametrize("patience, missed", [(3600, []), (1, [2])])
def test_out_of_order_revision_is_accepted_until_candle_is_finalized(
    spark, inbox, folder, patience, missed
):
    revision_source = inbox(schemas.CANDLE_REVISIONS_SCHEMA)
    job = CandleFinalizationJob(spark, folder, patience_seconds=patience)
    job.run(revision_source.after(make_candle_revision(30, 1.0, 1)))
    out_of_order_revisions = (
        make_candle_revision(0, 1.0, 2),
        make_candle_revision(0, 1.0, 3, interval_code="1h"),
        make_candle_revision(29, 1.0, 4),
    )
    crash_and_restart(job, revision_source.after(*out_of_order_revisions))
    job.drain(revision_source.after())
    assert collect_sorted_rows(job.candles.read(), "revision") == [
        (revision,) for revision in (1, 2, 3, 4) if revision not in missed
    ]
    assert collect_sorted_rows(job.set_aside(), "revision", "reason") == [
        (revision, "missed") for revision in missed
    ]


@pytest.mark.parametrize(
    "start", [0, -60 * 365 * 86_400], ids=["in 2024", "before 1970"]
)
def test_every_tick_is_aggregated_or_rejected(spark, inbox, folder, start):
    def make_ticks(*seconds):
        return [make_tick(second, start + second, start + second) for second in seconds]

    tick_source = inbox(schemas.TRADE_TICKS_SCHEMA)
    job = TradeCandleJob(spark, folder)
    job.run(tick_source.after(*make_ticks(20, 170)))
    job.run(
        tick_source.after(*make_ticks(15, 400), make_tick(0, start, start, price=None))
    )
    job.drain(tick_source.after(*make_ticks(16, 250)))
    assert collect_column_values(job.bars.read(), "trades") == [2, 1, 1, 1]
    assert collect_sorted_rows(job.set_aside(), "trade_id", "reason") == [
        (0, "unusable"),
        (16, "missed"),
    ]


def test_tick_contributes_to_all_overlapping_sliding_windows(spark, inbox, folder):
    tick_source = inbox(schemas.TRADE_TICKS_SCHEMA)
    job = SlidingAverageJob(spark, folder, window_minutes=3)
    job.run(
        tick_source.after(
            make_tick(1, 0, 120, price=2.0),
            make_tick(2, 1, 121.000001),
            make_tick(3, 100, 190, price=4.0),
        )
    )
    assert collect_sorted_rows(job.windows.read(), "window_start", "average") == [
        (at(-2), 2.0)
    ]
    job.drain(tick_source.after(make_tick(4, 179.9, 200, price=9.0)))
    assert collect_column_values(job.windows.read(), "average", "window_start") == [
        2.0,
        3.0,
        5.0,
        6.5,
        9.0,
    ]
    assert collect_sorted_rows(job.set_aside(), "trade_id", "reason") == [(2, "late")]


def few_candles(candles):
    """Sum close prices per symbol, keeping totals below 10 so that later input can retract a row."""
    return (
        candles.groupBy("symbol")
        .agg(F.sum("close_price").alias("closes"))
        .where("closes < 10")
    )


def whole_market(candles):
    return candles.agg(F.sum("close_price"))


@pytest.mark.parametrize(
    "analysis",
    [averages.simple_average, averages.moving_average, few_candles, whole_market],
)
def test_streaming_analysis_matches_batch_result(
    spark, inbox, folder, tmp_path, analysis
):
    history = [
        make_candle_revision(0, 1.0, 99, symbol="B"),
        *(make_candle_revision(minute, float(minute), minute) for minute in range(12)),
    ]
    revision_source = inbox(schemas.CANDLE_REVISIONS_SCHEMA)
    job = CandleAnalysisJob(
        spark, folder, analysis, create_folder_sink(f"{tmp_path}/sink")
    )
    job.run(revision_source.after(*history[:7]))
    crash_and_restart(job, revision_source.after(*history[7:]))
    job.drain(revision_source.after())
    expected_df = analyses.analyse(
        table(spark, schemas.CANDLE_REVISIONS_SCHEMA, history), analysis
    )
    assert_same_table(
        materialize_changelog(spark.read.parquet(f"{tmp_path}/sink/*")), expected_df
    )


def test_ordered_topic_analysis_handles_late_and_revised_candles(
    spark, inbox, folder, tmp_path
):
    loads = [
        [make_record(5, 1439, 1.0), make_record(6, 1441, 2.0)],
        [make_record(7, 1440, 3.0)],
    ]
    loads.append([make_record(8, 1440, None), make_record(0, 1441, 9.0)])
    record_source = inbox(schemas.TOPIC_RECORDS_SCHEMA)
    job = CustomTopicAnalysisJob(
        spark,
        folder,
        "desk",
        analyses.daily_summary,
        create_folder_sink(f"{tmp_path}/sink"),
    )
    daily_summaries = []
    for load in loads:
        job.run(record_source.after(*load))
        snapshot_df = materialize_changelog(spark.read.parquet(f"{tmp_path}/sink/*"))
        daily_summaries.append(collect_sorted_rows(snapshot_df, "candles", "rises"))
    assert daily_summaries == [[(1, 0), (1, 1)], [(1, 0), (2, 1)], [(1, 0), (2, 0)]]
    candles_df = topic_candles(
        table(spark, schemas.TOPIC_RECORDS_SCHEMA, sum(loads, []))
    )
    assert_same_table(snapshot_df, analyses.daily_summary(candles_df))


def test_streaming_indicators_resume_from_saved_state(spark, inbox, folder):
    closes = [
        None,
        10.0,
        11.0,
        None,
        13.0,
        12.0,
        14.0,
        None,
        18.0,
        17.0,
        19.0,
        16.0,
        15.0,
    ]
    history = [
        make_candle_revision(minute, close, minute)
        for minute, close in enumerate(closes)
    ]
    revision_source = inbox(schemas.CANDLE_REVISIONS_SCHEMA)
    job = IndicatorJob(spark, folder, window_size=3, period=3)
    job.run(revision_source.after(*history[:7]))
    job.run(revision_source.after(*history[7:]))
    job.drain(revision_source.after())

    history_df = table(spark, schemas.CANDLE_REVISIONS_SCHEMA, history)
    results_df = job.results.read()
    assert len(job.results.batches()) == 3
    assert_same_table(results_df.drop("rsi"), averages.moving_average(history_df, 3))
    assert_same_table(
        results_df.drop("moving_average").dropna(subset="close_price"),
        indicators.rsi(history_df, 3),
    )


def test_change_capture_compares_against_previous_runs(spark, inbox, folder):
    revision_source = inbox(schemas.CANDLE_REVISIONS_SCHEMA)
    job = CandleChangeCaptureJob(spark, folder)
    job.run(
        revision_source.after(
            make_candle_revision(0, 1.0, 1), make_candle_revision(0, 1.0, 5)
        )
    )
    later_revisions = [
        make_candle_revision(0, close, revision, received_at=at(days=9))
        for close, revision in ((2.0, 3), (1.0, 6), (None, 7))
    ]
    crash_and_restart(job, revision_source.after(*later_revisions))
    changes = [
        json.loads(payload)
        for payload in collect_column_values(job.topics.read(), "payload", "msg_offset")
    ]
    assert [(change["revision"], change["change_kind"]) for change in changes] == [
        (1, "new"),
        (7, "changed"),
    ]


def test_bars_deduplicate_ticks_and_are_not_closed_by_future_dated_trade(
    spark, inbox, folder
):
    tick_source = inbox(schemas.TRADE_TICKS_SCHEMA)
    job = TradeCandleJob(spark, folder)
    job.run(tick_source.after(make_tick(1, 86_400, 1), make_tick(2, 5, 5.5)))
    job.drain(
        tick_source.after(
            make_tick(2, 5, 5.5),
            make_tick(3, 4, 5.5),
            make_tick(4, 59, 179.9),
            make_tick(5, 0, 180),
        )
    )
    assert collect_column_values(job.bars.read(), "trades") == [3, 1]
    assert collect_sorted_rows(job.set_aside(), "trade_id", "reason") == [(5, "late")]


def test_ticks_are_buffered_while_candle_stream_lags(spark, inbox, folder):
    tick_source = inbox(schemas.TRADE_TICKS_SCHEMA)
    revision_source = inbox(schemas.CANDLE_REVISIONS_SCHEMA, "copies")
    job = TradeRangeCheckJob(spark, folder)
    job.run(
        tick_source.after(make_tick(1, 5, 5, price=3.0), make_tick(2, 9000, 9000)),
        revision_source.after(
            make_candle_revision(0, 1.0, 1, low_price=1.0, high_price=2.0)
        ),
    )
    assert collect_sorted_rows(job.checked()) == []
    job.run(
        tick_source.after(make_tick(3, 9001, 9001)),
        revision_source.after(
            make_candle_revision(0, 1.0, 2, low_price=1.0, high_price=3.0),
            make_candle_revision(5, 1.0, 3),
        ),
    )
    assert collect_sorted_rows(job.checked(), "trade_id", "placement") == [
        (1, "inside")
    ]


def test_session_job_restores_open_sessions_and_ignores_replayed_events(
    spark, inbox, folder
):
    event_types = ["join", "leave", "join", "join", "fail"]
    history = [
        (minute, at(minute), "s", "a", event_type)
        for minute, event_type in enumerate(event_types)
    ]
    event_source = inbox(schemas.SUBSCRIBER_EVENTS_SCHEMA)
    job = SubscriberSessionJob(spark, folder)
    job.run(event_source.after(*history[:3]))
    crash_and_restart(job, event_source.after(*history))
    assert collect_sorted_rows(
        job.sessions.read(), "join_event_id", "end_kind", "seconds"
    ) == [(0, "leave", 60), (2, "fail", 120)]


def test_log_store_prevents_path_traversal_and_prunes_partitions(
    spark, inbox, folder, tmp_path
):
    log_source = inbox(schemas.LOG_ENTRIES_SCHEMA)
    job = LogIngestJob(spark, folder)
    job.run(
        log_source.after(
            make_log_entry(2, 0),
            make_log_entry(3, 0, "../../up"),
            make_log_entry(4, 0, metadata="[]"),
        )
    )
    job.run(
        log_source.after(
            make_log_entry(1, 5), make_log_entry(5, 1440), make_log_entry(6, 0, "API")
        )
    )

    assert {path.parents[3] for path in tmp_path.rglob("*.json")} == {
        Path(job.store.path)
    }
    assert collect_sorted_rows(job.quarantine.read(), "log_id", "reason") == [
        (4, "bad_metadata")
    ]
    assert collect_sorted_rows(job.store.scan("../../up", "20240101"), "log_id") == [
        (3,)
    ]
    glob_patterns, original_glob = [], storage.glob
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            storage,
            "glob",
            lambda spark, pattern: glob_patterns.append(pattern)
            or original_glob(spark, pattern),
        )
        lines_df = job.store.scan("api", "20240101")
    assert collect_sorted_rows(lines_df, "line_no", "log_id") == [(1, 2), (2, 1)]
    assert all(
        "/service_folder=api/log_date=20240101/" in path
        for path in [*glob_patterns, *lines_df.inputFiles()]
    )
    assert (
        collect_sorted_rows(job.store.scan("api"))
        == collect_sorted_rows(LogStore(spark, f"{tmp_path}/missing").scan("api"))
        == []
    )


def test_alert_counts_errors_across_runs_and_fires_when_window_closes(
    spark, inbox, folder
):
    log_source = inbox(schemas.LOG_ENTRIES_SCHEMA)
    job = ErrorAlertJob(spark, folder, min_errors=2)
    job.run(
        log_source.after(
            make_log_entry(1, 0, level="info"),
            make_log_entry(2, 1),
            make_log_entry(3, 2),
        )
    )
    assert collect_sorted_rows(job.alerts.read()) == []
    job.run(
        log_source.after(
            make_log_entry(4, 2), make_log_entry(5, 5), make_log_entry(6, 6)
        )
    )
    assert collect_sorted_rows(job.alerts.read()) == [("api", at(), 3, 4, at(1))]


def test_log_store_ignores_uncommitted_writes(spark, inbox, folder):
    log_source = inbox(schemas.LOG_ENTRIES_SCHEMA)
    job = LogIngestJob(spark, folder)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(storage, "leave_marker")
        job.run(log_source.after(make_log_entry(1, 0)))
    assert collect_sorted_rows(job.store.read()) == []
    crash_and_restart(job, log_source.after())
    assert (
        collect_sorted_rows(job.store.read(), "log_id")
        == collect_sorted_rows(job.store.scan("api", "20240101"), "log_id")
        == [(1,)]
    )


def test_tail_recovers_from_crash_without_data_loss_or_duplicates(spark, inbox, folder):
    record_source = inbox(schemas.TOPIC_RECORDS_SCHEMA)
    job = TopicTailJob(spark, folder)
    job.run(record_source.after(make_record(0, 0, 1.0)))
    non_candle_records = ("t", 0, 2, at(2), None, b"{"), ("t", 0, 3, at(3), None, b"7")
    crash_and_restart(
        job, record_source.after(make_record(1, 0, 1.0), *non_candle_records)
    )
    assert collect_sorted_rows(job.values.read(), "msg_offset", "json_kind") == [
        (0, "object"),
        (1, "object"),
        (3, "number"),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "msg_offset") == [(2,)]


def test_fan_out_applies_events_at_record_timestamp_and_recovers_from_crash(
    spark, inbox, folder
):
    commands = {1: "start", 3: "pause", 4: "resume"}
    events = [(0, "a", "join"), (2, "b", "join"), (4, "a", "fail")]
    commands_df = table(
        spark,
        schemas.STREAM_COMMANDS_SCHEMA,
        [
            (command_id, at(command_id), "t", action, None)
            for command_id, action in commands.items()
        ],
    )
    events_df = table(
        spark,
        schemas.SUBSCRIBER_EVENTS_SCHEMA,
        [(event_id, at(event_id), "t", *event) for event_id, *event in events],
    )
    record_source = inbox(schemas.TOPIC_RECORDS_SCHEMA)
    job = SubscriberFanOutJob(spark, folder)
    job.run(
        record_source.after(make_record(0, 0, 1.0), make_record(1, 0, 1.0)),
        commands_df,
        events_df,
    )
    crash_and_restart(
        job,
        record_source.after(*(make_record(offset, 0, 1.0) for offset in (2, 3, 4))),
        commands_df,
        events_df,
    )
    assert collect_sorted_rows(
        job.deliveries.read(), "msg_offset", "subscriber_id"
    ) == [(1, "a"), (2, "a"), (2, "b"), (4, "b")]


def test_feed_service_applies_live_commands_and_subscriber_events_and_recovers_from_crash(
    spark, inbox, folder
):
    sources = [
        inbox(schemas.TABLE_SCHEMAS[name], name)
        for name in ("feed_responses", "stream_commands", "subscriber_events")
    ]

    def write_inputs(poll_ids, commands, events):
        """Write the inputs, using each ID as its minute offset, and return the three source streams."""
        return (
            sources[0].after(
                *(
                    (
                        poll_id,
                        "AAA",
                        "1m",
                        at(poll_id),
                        *make_response(poll_id, [1, 2, "oops"])[4:],
                    )
                    for poll_id in poll_ids
                )
            ),
            sources[1].after(
                *(
                    (command_id, at(command_id), "venue-aaa-1m", action, None)
                    for command_id, action in commands.items()
                )
            ),
            sources[2].after(
                *(
                    (event_id, at(event_id), "venue-aaa-1m", *event.split())
                    for event_id, event in events.items()
                )
            ),
        )

    job = FeedServiceJob(spark, folder)
    query = job.start(
        *write_inputs([0, 1], {1: "start"}, {0: "early join", 1: "a join"}),
        every="100 milliseconds",
    )
    for inputs in (([], {2: "pause"}, {}), ([1, 2], {}, {}), ([], {}, {})):
        query.processAllAvailable()
        write_inputs(*inputs)
    query.stop()
    crash_and_restart(
        job,
        *write_inputs(
            [3, 5], {3: "resume", 4: "stop", 5: "resume"}, {3: "b join", 5: "a leave"}
        ),
    )

    expected_polls = [
        (0, "unknown", 0),
        (1, "active", 1),
        (2, "paused", 1),
        (3, "active", 2),
        (5, "stopped", 1),
    ]
    assert (
        collect_sorted_rows(job.polls.read(), "poll_id", "status", "subscribers")
        == expected_polls
    )
    assert collect_sorted_rows(job.topics.read().select(header("poll_id", "int"))) == [
        (1,),
        (1,),
        (3,),
        (3,),
    ]
    assert collect_sorted_rows(
        job.deliveries.read().groupBy("subscriber_id").count()
    ) == [("a", 4), ("b", 2)]
    assert collect_sorted_rows(job.quarantine.read(), "poll_id", "entry_index") == [
        (1, 2),
        (3, 2),
    ]
    assert collect_sorted_rows(
        job.registry.read(), "status", "started_at", "last_updated"
    ) == [("stopped", at(1), at(4))]


def test_consumers_receive_frames_for_records_appended_while_connected(
    spark, inbox, folder
):
    frames_by_batch = {}

    def sink(frames_df, batch_id):
        frames_by_batch[batch_id] = [
            (join_event_id, json.loads(frame))
            for join_event_id, frame in collect_sorted_rows(
                frames_df, "join_event_id", "frame"
            )
        ]

    def make_records(*payloads):
        return [
            ("t}", 0, minute, at(minute), None, payload) for minute, payload in payloads
        ]

    record_source = inbox(schemas.TOPIC_RECORDS_SCHEMA)
    event_source = inbox(schemas.SUBSCRIBER_EVENTS_SCHEMA, "events")
    job = MultiConsumerTailJob(spark, folder, sink)
    job.run(
        record_source.after(*make_records((0, b"0"), (1, b" [1]"))),
        event_source.after((1, at(1), "t}", "a", "join")),
    )
    later_events = [
        (minute, at(minute), "t}", "a", event_type)
        for minute, event_type in ((2, "join"), (4, "leave"), (5, "join"))
    ]
    crash_and_restart(
        job,
        record_source.after(
            *make_records((2, b"{"), (3, b"null"), (4, b"4"), (5, b"{}"))
        ),
        event_source.after(*later_events),
    )

    def make_frame(offset, value):
        return {"topic": "t}", "partition": 0, "offset": offset, "value": value}

    assert list(frames_by_batch.values()) == [
        [(1, make_frame(1, [1]))],
        [(1, make_frame(3, None)), (5, make_frame(5, {}))],
    ]
    assert collect_sorted_rows(job.quarantine.read(), "join_event_id", "payload") == [
        (1, b"{")
    ]
