"""Edge-case tests for the built-in queries, using small inputs and hand-calculated expected results."""

import json

import pyarrow.parquet as pq
import pytest
from pytest import approx

from candleworks.plans import analysis, candles, control, ingest, live, logs, market
from candleworks.schemas import TABLE_SCHEMAS
from tests.support import (
    make_arrow_table,
    at,
    make_candle_revision,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a query on the given tables and collects the selected columns as sorted rows."""

    def run_query(query, columns, **tables):
        data_dir = tmp_path_factory.mktemp("tables")
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(TABLE_SCHEMAS[name], rows),
                data_dir / f"{name}.parquet",
            )
        return collect_sorted_rows(query(spark, str(data_dir)), *columns.split())

    return run_query


def make_subscription(minute, symbol, interval_code=None, limit=None):
    return minute, at(minute), symbol, interval_code, limit


def make_response(minute, symbol, status=200, body="[]"):
    return minute, symbol, "1m", at(minute), status, body


def command(minute, stream_id, action):
    return minute, at(minute), stream_id, action, None


def make_log_entry(second, level, metadata=None):
    return int(second), at(seconds=second), "api", level, "text", None, metadata


def test_feed_scan_uses_last_entries_of_latest_response(run):
    subscriptions = [
        make_subscription(minute, symbol, limit=2)
        for minute, symbol in enumerate("abcd")
    ]
    responses = [
        make_response(1, "A", body="[[9]]"),
        make_response(2, "A", body="[[1], [2], [3]]"),
    ]
    responses += [make_response(3, "B", 300), make_response(4, "C", body="{}")]
    columns = "symbol outcome entries first_open_ms"
    actual = run(
        ingest.feed_scan, columns, subscriptions=subscriptions, feed_responses=responses
    )
    assert actual[0] == ("A", "ok", 2, 2)
    assert [row[1] for row in actual[1:]] == ["http_error", "bad_body", "no_response"]


def test_subscription_probe_starts_series_once_and_only_on_success(run):
    subscriptions = [
        make_subscription(minute, symbol)
        for minute, symbol in enumerate(["a"] * 5 + ["b", "c", " a"])
    ]
    responses = [
        make_response(0, "A", 429),
        make_response(1, "A", 404),
        make_response(2, "A", body="[] []"),
    ]
    responses += [
        make_response(4, "B"),
        make_response(9, "A", body="7"),
        make_response(9, "A", body="7"),
    ]
    assert run(
        ingest.subscription_probe,
        "",
        subscriptions=subscriptions,
        feed_responses=responses,
    ) == [
        (0, "probe_failed", 0),
        (1, "unlisted", 1),
        (2, "probe_failed", 2),
        (3, "started", 9),
        (4, "exists", None),
        (5, "probe_failed", None),
        (6, "unlisted", None),
        (7, "invalid", None),
    ]


def test_rejected_series_is_not_scheduled_until_resubscribed(run):
    subscriptions = [
        make_subscription(0, "a"),
        make_subscription(1, "b"),
        make_subscription(2, "c"),
        make_subscription(9, "d"),
    ]
    responses = [
        make_response(3, "A"),
        make_response(4, "B", 429),
        make_response(5, "C", 400),
        make_response(6, "D", 400),
    ]
    actual = run(
        ingest.poll_schedule,
        "symbol due_at",
        subscriptions=subscriptions,
        feed_responses=responses,
    )
    assert actual == [("A", at(4)), ("B", at(4, 5)), ("C", None), ("D", at(9))]


def test_outage_ends_at_next_successful_poll(run):
    responses = [
        make_response(minute, "A", status)
        for minute, status in enumerate([200, 500, None, 200, 404])
    ]
    actual = run(
        ingest.poll_outages,
        "first_poll_id failed_polls seconds",
        feed_responses=responses * 2,
    )
    assert actual == [(1, 2, 120.0), (4, 1, None)]


def test_feed_and_topics_are_reconciled_per_candle(run):
    entries = [
        [int(at(minute).timestamp()) * 1000, 1, 1, 1, 5, 1, 0, 1, 1, 1, 1]
        for minute in (0, 1, 2)
    ]
    payloads = [
        {"open_time": at(minute).isoformat(), "close": close}
        for minute, close in ((1, 5), (2, 6), (3, 5))
    ]
    records = [
        ("venue-a-1m", 0, offset, at(), None, json.dumps(payload).encode())
        for offset, payload in enumerate(payloads)
    ]
    responses = [make_response(0, "A", body=json.dumps(entries))]
    actual = run(
        ingest.feed_topic_reconcile,
        "open_time verdict",
        feed_responses=responses,
        topic_records=records,
    )
    assert [verdict for _, verdict in actual] == [
        "feed_only",
        "same",
        "differs",
        "topic_only",
    ]


def test_stopped_stream_stays_registered_and_cannot_be_resubscribed(run):
    commands = [
        command(0, "venue-a-1m", "start"),
        command(1, "venue-a-1m", "stop"),
        command(2, "venue-b-1m", "pause"),
    ]
    api_calls = [
        ("resume", "venue-a-1m"),
        ("list", "venue-a-1m"),
        ("stop", "venue-b-1m"),
        ("stop", "venue-a-1M"),
    ]
    requests = [
        (request_id, at(), None, route, stream_id, None)
        for request_id, (route, stream_id) in enumerate(api_calls)
    ]
    assert run(
        control.known_streams,
        "request_id",
        api_requests=requests,
        stream_commands=commands,
    ) == [(0,)]

    subscriptions = [
        make_subscription(0, "A"),
        make_subscription(1, "a", "1M"),
        make_subscription(2, "b", limit=1001),
    ]
    subscriptions += [make_subscription(3, "B", limit=1000), make_subscription(4, "b")]
    actual = run(
        control.new_subscriptions,
        "subscription_id stream_id",
        subscriptions=subscriptions,
        stream_commands=commands,
    )
    assert actual == [(1, "venue-a-1M"), (3, "venue-b-1m")]


def test_subscriber_queries_ignore_duplicate_joins_and_break_ties_by_event_id(run):
    history = [(0, "a", "join"), (1, "a", "join"), (2, "b", "join"), (2, "b", "fail")]
    history += [(3, "c", "leave"), (3, "c", "join")]
    events = [
        (event_id, at(minute), "s", subscriber_id, event_type)
        for event_id, (minute, subscriber_id, event_type) in enumerate(history)
    ]
    subscribers = run(
        control.live_subscribers, "subscriber_id member_since", subscriber_events=events
    )
    assert subscribers == [("a", at(0)), ("c", at(3))]
    records = [(topic, 0, 0, at(-5), None, None) for topic in "sS"]
    actual = run(
        control.subscriber_fanout,
        "topic subscriber_id",
        subscriber_events=events * 2,
        topic_records=records,
    )
    assert actual == [("s", "a"), ("s", "c")]
    assert run(
        control.peak_subscribers, "subscribers peak peak_at", subscriber_events=events
    ) == [(3, 2, at(3))]


def test_stream_is_stale_only_after_more_than_two_intervals(run):
    commands = [
        command(minute, stream_id, "start") for minute, stream_id in enumerate("abc")
    ]
    last_record_times = {"a": at(8), "b": at(8, -1e-6), "other": at(10)}
    records = [
        (topic, 0, 0, appended_at, None, None)
        for topic, appended_at in last_record_times.items()
    ]
    actual = run(
        control.stale_streams,
        "stream_id stale",
        stream_commands=commands,
        topic_records=records,
    )
    assert actual == [("a", False), ("b", True), ("c", True)]


def test_latest_candles_uses_limit_from_first_subscription(run):
    revisions = [
        *(make_candle_revision(minute, 1.0, minute) for minute in range(4)),
        make_candle_revision(3, 2.0, 9),
    ]
    subscriptions = [
        make_subscription(0, "aaa", limit=2),
        make_subscription(1, "aaa", limit=3),
    ]
    actual = run(
        candles.latest_candles,
        "open_time close_price",
        candle_revisions=revisions,
        subscriptions=subscriptions,
    )
    assert actual == [(at(2), 1.0), (at(3), 2.0)]


def test_revision_stats_distinguishes_duplicate_changed_and_out_of_order_revisions(run):
    revisions = [
        make_candle_revision(0, 1.0, 1),
        make_candle_revision(0, 1.0, 2),
        make_candle_revision(1, 1.0, 3, received_at=at(9)),
        make_candle_revision(1, None, 4),
    ]
    revisions.append(make_candle_revision(0, 1.0, 5, open_time=None))
    actual = run(
        candles.revision_stats,
        "copies unkeyed candles changed overtaken",
        candle_revisions=revisions,
    )
    assert actual == [(5, 1, 2, 1, 1)]


def test_null_violates_only_missing_field_rule(run):
    revisions = [
        make_candle_revision(
            0.5, 0.0, 1, low_price=1.0, taker_buy_base=5.0, close_time=at(1, -0.001)
        )
    ]
    actual = run(candles.candle_quality_audit, "rule_name", candle_revisions=revisions)
    assert actual == [
        ("missing_field",),
        ("off_grid",),
        ("price_not_positive",),
        ("price_order",),
    ]


def test_market_snapshot_excludes_candle_exactly_one_day_old(run):
    closes = {0: 1.0, 1: 2.0, 1440: 6.0, 1441: None}
    revisions = [
        make_candle_revision(minute, close, minute, open_price=close, volume=1.0)
        for minute, close in closes.items()
    ]
    actual = run(
        market.market_snapshot,
        "last_price candles day_high day_volume day_change",
        candle_revisions=revisions,
    )
    assert actual == [(6.0, 2, None, 2.0, 2.0)]


def test_asof_join_matches_only_closed_hourly_candles(run):
    hourly_candles = [
        make_candle_revision(0, 7.0, 1, interval_code="1h"),
        make_candle_revision(60, None, 2, interval_code="1h"),
    ]
    minute_candles = [
        make_candle_revision(minute, None, minute) for minute in (59, 60, 500)
    ]
    actual = run(
        market.multi_interval_asof,
        "open_time hour_close",
        candle_revisions=hourly_candles + minute_candles,
    )
    assert actual == [(at(59), None), (at(60), 7.0), (at(500), 7.0)]


def test_named_analysis_validates_jobs_and_uses_latest_revisions(run):
    closes = (0, 9), (0, 1), (1, 2), (2, 6)
    payloads = [
        {"open_time": at(minute).isoformat(), "close": close}
        for minute, close in closes
    ]
    records = [
        ("t", 0, offset, at(), None, json.dumps(payload).encode())
        for offset, payload in enumerate(payloads)
    ]
    job_specs = [
        ("t", None, 0),
        ("x", None, None),
        (None, None, None),
        ("t", "Simple", None),
    ]
    job_specs += [("t", "moving_average", window_size) for window_size in (0, 2, 4)]
    jobs = [(job_id, at(), "job", *spec) for job_id, spec in enumerate(job_specs)]
    assert run(
        analysis.named_analysis,
        "job_id status candles result",
        analysis_jobs=jobs,
        topic_records=records,
    ) == [
        (0, "done", 3, 3.0),
        (1, "done", 0, None),
        (2, "invalid", None, None),
        (3, "unsupported", None, None),
        (4, "bad_window", None, None),
        (5, "done", 3, 4.0),
        (6, "done", 3, None),
    ]


@pytest.mark.parametrize("query", [analysis.custom_analysis, live.result_sink])
def test_buyer_led_requires_taker_share_above_threshold(run, query):
    fields = [(2.0, 5.0, 3.0), (0.0, 5.0, 3.5), (2.0, 0.0, 1.0)]
    revisions = [
        make_candle_revision(
            minute,
            1.0,
            minute,
            high_price=3.0,
            low_price=2.0,
            open_price=price,
            volume=volume,
            taker_buy_base=taker_buy_volume,
        )
        for minute, (price, volume, taker_buy_volume) in enumerate(fields)
    ]
    actual = run(
        query,
        "open_time relative_range taker_share buyer_led",
        candle_revisions=revisions,
    )
    assert [row[1:] for row in actual] == [
        (0.5, 0.6, False),
        (None, 0.7, True),
        (0.5, None, None),
    ]


def test_backtest_trades_breakout_at_next_open_and_ignores_ties(run):
    closes = [10.0] * 19 + [11.0, 11.0, 12.0, 13.0, 10.0, 9.0, 14.0, 1.0]
    revisions = [
        make_candle_revision(minute, close, minute, open_price=100.0 + minute)
        for minute, close in enumerate(closes)
    ]
    actual = run(
        market.strategy_backtest,
        "trade_no entry_price exit_price capital",
        candle_revisions=revisions,
    )
    assert actual == [
        (1, 122.0, 125.0, approx(125 / 122 * 0.999**2)),
        (2, 126.0, None, None),
    ]


def test_log_levels_are_case_insensitive_but_not_trimmed(run):
    entries = [
        make_log_entry(*entry)
        for entry in enumerate(
            ["debug", "Info", "warn", " DEBUG", "NOTSET", "fatal", None]
        )
    ]
    assert run(logs.log_level_filter, "log_id severity", log_entries=entries) == [
        (1, 20),
        (2, 30),
        (3, 20),
        (5, 50),
    ]


def test_gap_of_exactly_one_minute_does_not_end_error_burst(run):
    entries = [
        make_log_entry(0, "ERROR"),
        make_log_entry(60, "fatal"),
        make_log_entry(90, "INFO"),
        make_log_entry(120.000001, "ERROR"),
    ]
    assert run(logs.log_error_bursts, "errors", log_entries=entries) == [(1,), (2,)]


def test_stream_id_is_read_only_from_top_level_string_field(run):
    metadata = [
        '{"stream_id": "s"}',
        '{"stream_id": "s"}',
        '{"stream_id": 7}',
        '{"cause": {"stream_id": "s"}}',
    ]
    entries = [
        make_log_entry(second, "ERROR" if second else "INFO", metadata_json)
        for second, metadata_json in enumerate(metadata)
    ]
    actual = run(
        logs.stream_error_report,
        "stream_id entries errors",
        log_entries=entries,
        stream_commands=[],
    )
    assert actual == [("s", 2, 1)]
