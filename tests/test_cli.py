"""End-to-end tests of CLI commands, chained into typical operational workflows."""

import json

import pyarrow.parquet as pq
import pytest

from candleworks import cli, schemas
from candleworks.sources.results import get_latest_results
from candleworks.sources.topics import ParquetTopicStore
from tests.support import (
    make_arrow_table,
    at,
    make_candle_revision,
    collect_sorted_rows,
    collect_column_values,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``~`` to the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()], spark
    )


@pytest.fixture
def store(spark, tmp_path):
    return lambda name, rows: pq.write_table(
        make_arrow_table(schemas.TABLE_SCHEMAS[name], rows),
        tmp_path / f"{name}.parquet",
    )


def test_pipeline_from_poll_to_result_topic(spark, tmp_path, run, store):
    entries = [
        [60_000 * minute, 1, 1, 1, close, 1, 0, 1, 1, 1, 1]
        for minute, close in enumerate([9, 1, 3, 7])
    ]
    (tmp_path / "ABC").write_text(json.dumps(entries))
    store("subscriptions", [(1, at(), "abc", None, 3)])

    run(
        "poll --subscriptions ~/subscriptions.parquet --url file://~/{symbol} --destination ~/landed --tasks 1"
    )
    run(
        "ingest --source ~/landed --destination ~/topics --prefix desk --job-dir ~/a "
        "--subscriptions ~/subscriptions.parquet"
    )
    run(
        "analyse --name x --source ~/topics --type moving_average --window-size 2 --sink topics:~/results "
        "--job-dir ~/b"
    )
    run("replay --source ~/topics --first 2 --output ~/replayed")

    records_df = ParquetTopicStore(spark, f"{tmp_path}/results").read(
        ["analysis-moving_average-desk-abc-1m"]
    )
    results_df = get_latest_results(
        records_df, "open_time timestamp, moving_average double", ["open_time"]
    )
    assert collect_column_values(results_df, "moving_average") == [None, 2.0, 5.0]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/replayed/*"), "replay_no"
    ) == [(1,), (2,)]


def test_probe_feed_and_tail_deliver_candle_to_subscriber(
    spark, tmp_path, run, store, capsys
):
    store(
        "subscriptions",
        [(1, at(), "abc", None, None), (2, at(), "unheard", None, None)],
    )
    store(
        "feed_responses",
        [(1, "ABC", "1m", at(1), 200, json.dumps([[0, 1, 1, 1, 7, 1, 0, 1, 1, 1, 1]]))],
    )
    store("stream_commands", [(1, at(), "venue-abc-1m", "start", None)])
    store("subscriber_events", [(1, at(), "venue-abc-1m", "desk", "join")])

    run(
        "probe --subscriptions ~/subscriptions.parquet --source ~/feed_responses.parquet --job-dir ~/a --output ~/why"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/a/started/*"), "stream_id"
    ) == [("venue-abc-1m",)]
    run("feed --data-dir ~ --destination ~/topics --job-dir ~/b")
    run("tail --source ~/topics --consumers ~/subscriber_events.parquet --job-dir ~/c")
    delivery = json.loads(capsys.readouterr().out)
    assert (
        delivery["subscriber_id"],
        json.loads(delivery["frame"])["value"]["close"],
    ) == ("desk", 7)


def test_published_messages_can_be_tailed(run, store, capsys):
    store(
        "outbound_messages",
        [
            (1, at(), "notes", '{"kept": 1}'),
            (2, at(), "notes", "[2]"),
            (3, at(), "other", "{}"),
        ],
    )
    run(
        "publish --source ~/outbound_messages.parquet --destination ~/topics --job-dir ~/a"
    )
    run("tail --source ~/topics --topics notes --since 2024-01-01 --job-dir ~/b")
    output_rows = map(json.loads, capsys.readouterr().out.splitlines())
    assert [(row["topic"], row["value_json"]) for row in output_rows] == [
        ("notes", '{"kept": 1}')
    ]


def test_live_job_emits_only_finalized_candles(spark, tmp_path, run, store):
    store(
        "candle_revisions",
        [make_candle_revision(0, 1.0, 1), make_candle_revision(9, 2.0, 2)],
    )
    run("live final-candles --data-dir ~ --job-dir ~/job")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/job/candles/*"), "revision"
    ) == [(1,)]


def test_logs_are_written_and_read(run, store, capsys):
    messages = enumerate(["first day", "next"])
    store(
        "log_entries",
        [
            (day, at(days=day), "api", "INFO", text, None, None)
            for day, text in messages
        ],
    )
    run("write-logs --source ~/log_entries.parquet --job-dir ~/job")
    run("read-logs --job-dir ~/job --service api --day 20240101")
    stdout = capsys.readouterr().out
    assert "first day" in stdout and "next" not in stdout


@pytest.mark.parametrize(
    "line",
    [
        "query simple_average --data-dir ~",
        "merge --source ~/candle_revisions.parquet --table ~/table --load-no 1",
        "analyse --name x --source ~/topic_records.parquet --job-dir ~/job --sink console",
    ],
)
def test_results_are_printed(run, store, capsys, line):
    store("candle_revisions", [make_candle_revision(0, 12.25)])
    payload = b'{"open_time": "2024-01-01T00:00:00", "close": 12.25}'
    store(
        "topic_records",
        [(topic, 0, 0, at(), None, payload) for topic in ("t", "analysis-simple-t")],
    )
    run(line)
    stdout = capsys.readouterr().out
    assert "12.25" in stdout and "analysis-simple-t" not in stdout


@pytest.mark.parametrize(
    "option, complaint",
    [("--type median", "invalid choice"), ("--window-size 0", "at least 1")],
)
def test_invalid_analysis_options_fail_fast(capsys, option, complaint):
    with pytest.raises(SystemExit):
        cli.main(
            f"analyse --name x --source topics --job-dir job --sink out {option}".split()
        )
    assert complaint in capsys.readouterr().err


def test_console_sink_prints_all_rows_of_custom_analysis(run, store, capsys):
    payload = b'{"open_time": "2024-01-01T00:00:00", "high": 2}'
    store(
        "topic_records", [(f"topic-{i}", 0, 0, at(), None, payload) for i in range(88)]
    )
    run(
        "analyse --name x --source ~/topic_records.parquet --job-dir ~/job --sink console "
        "--function candleworks.operators.analyses:daily_summary"
    )
    assert [
        json.loads(line)["day_high"] for line in capsys.readouterr().out.splitlines()
    ] == [2.0] * 88


def test_lists_queries_without_spark_session(capsys):
    cli.main(["list"])
    assert "moving_average " in capsys.readouterr().out
