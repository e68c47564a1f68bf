"""Tests for output tables, incremental tables, topic stores and the exchange client."""

import io
import random
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
from pyspark.sql.functions import (
    coalesce,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    struct,
)

from candleworks import storage
from candleworks.functions.intervals import storage_partition
from candleworks.jobs.average_table import AverageTable
from candleworks.jobs.candle_table import CandleTable
from candleworks.jobs.polling import poll_once
from candleworks.jobs.rsi_table import RsiTable
from candleworks.operators import averages, indicators, records
from candleworks.operators.payloads import get_latest_closes
from candleworks.operators.revisions import get_current_candles, get_latest_per_key
from candleworks.schemas import (
    CANDLE_REVISIONS_SCHEMA,
    STREAM_COMMANDS_SCHEMA,
    SUBSCRIPTIONS_SCHEMA,
)
from candleworks.sources import exchange
from candleworks.sources.exchange import Endpoint, HttpExchange
from candleworks.sources.outputs import BatchAppendTable, UpsertTable
from candleworks.sources.results import get_latest_results, topic_sink
from candleworks.sources.tables import read_table
from candleworks.sources.topics import (
    RECORD_SCHEMA,
    ParquetTopicStore,
    PublishBatch,
    from_kafka,
    header,
    open_topics,
    to_kafka,
)
from tests.support import (
    assert_same_table,
    at,
    configured,
    make_candle_revision,
    collect_sorted_rows,
    table,
    collect_column_values,
)


def inject_failure(df, column):
    """Return a DataFrame that raises an error when the given column is evaluated."""
    return df.withColumn(column, coalesce(raise_error("executor lost"), column))


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    append_table = BatchAppendTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted_rows(append_table.read()) == []
    append_table.append(spark.range(1), "first")
    with pytest.raises(Exception, match="executor lost"):
        append_table.append(inject_failure(spark.range(1, 2), "id"), "second")
    assert collect_sorted_rows(append_table.read()) == [(0,)]

    append_table.append(spark.range(1, 2), "second")
    append_table.append(spark.range(9), "first")
    assert collect_sorted_rows(append_table.read()) == [(0,), (1,)]
    assert collect_sorted_rows(append_table.latest(before="second")) == [(0,)]


def test_upsert_table_reads_are_unchanged_by_compaction(spark, tmp_path):
    schema = "key string, value int"
    upsert_table = UpsertTable(spark, str(tmp_path), schema, ["key"], fan_in=2)
    for batch_id, rows in enumerate(
        [[("a", 1), ("b", 1)], [("a", None)], [("c", 3)], [("b", 4)], [("c", 5)]]
    ):
        upsert_table.upsert(table(spark, schema, rows), str(batch_id))
    assert collect_sorted_rows(upsert_table.read()) == [("a", None), ("b", 4), ("c", 5)]
    assert collect_sorted_rows(upsert_table.read(before="3")) == [
        ("a", None),
        ("b", 1),
        ("c", 3),
    ]
    assert (
        len({path.rsplit("/", 1)[0] for path in upsert_table.read().inputFiles()}) == 2
    )


def test_read_around_prunes_partitions_after_many_upserts(spark, tmp_path):
    schema = "code string, time timestamp, value int"
    upsert_table = UpsertTable(
        spark,
        str(tmp_path),
        schema,
        ["code", "time"],
        partition=storage_partition("time", "code"),
    )
    time_in_2019 = at(days=-1700)
    for load_id in range(20):
        rows = [
            ("1m", at(days=3 * load_id), load_id),
            ("1h", at(days=3 * load_id), load_id),
            ("1m", time_in_2019, load_id),
        ]
        upsert_table.upsert(table(spark, schema, rows[: 3 if load_id < 18 else 2]))
    pruned_df = upsert_table.read_around(
        table(spark, schema, [("1m", at(1, days=57), 0), ("1m", time_in_2019, 0)])
    )
    assert collect_sorted_rows(pruned_df) == [
        ("1m", time_in_2019, 17),
        ("1m", at(days=57), 19),
    ]
    assert len({path.split("/")[-2] for path in pruned_df.inputFiles()}) == 2
    range_df = upsert_table.read_around(
        table(spark, schema, [("1m", at(days=days), 0) for days in (3, 9)]),
        spanning=["code"],
    )
    assert collect_sorted_rows(range_df, "value") == [(1,), (2,), (3,)]


def test_candle_table_merge_is_atomic_and_idempotent(spark, tmp_path):
    candle_table = CandleTable(spark, str(tmp_path))
    first_df = table(
        spark,
        CANDLE_REVISIONS_SCHEMA,
        [
            make_candle_revision(0, 1.0, 5),
            make_candle_revision(1, 2.0, 6),
            make_candle_revision(0, 0.0, 7, open_time=None),
        ],
    )
    second_df = table(
        spark,
        CANDLE_REVISIONS_SCHEMA,
        [
            make_candle_revision(0, 9.0, 1),
            make_candle_revision(1, None, 8),
            make_candle_revision(2, 3.0, 2),
        ],
    )
    candle_table.merge(first_df, 1)
    with pytest.raises(Exception, match="executor lost"):
        candle_table.merge(inject_failure(second_df, "volume"), 2)
    assert collect_column_values(candle_table.read(), "close_price") == [1.0, 2.0]

    candle_table.merge(second_df, 2)
    assert collect_sorted_rows(candle_table.merge(first_df, 1)) == []
    candles = collect_sorted_rows(
        candle_table.read(), "inserted_load", "kept_load", "close_price"
    )
    assert candles == [(1, 1, 1.0), (1, 2, None), (2, 2, 3.0)]
    assert collect_sorted_rows(candle_table.quarantine.read(), "revision") == [(7,)]


def test_incremental_averages_match_full_recomputation(spark, tmp_path):
    minutes = sorted(random.Random(4).sample(range(0, 400, 2), 60))
    loads = [
        [make_candle_revision(minute, float(minute), minute) for minute in minutes],
        [
            make_candle_revision(minutes[10] + 1, 1e15, 500),
            make_candle_revision(minutes[40], None, 501),
            make_candle_revision(minutes[50], 7.0, -1),
        ],
        [
            make_candle_revision(minutes[10] + 1, 0.1, 502),
            make_candle_revision(-90, 1.0, 503),
            make_candle_revision(900, 1.0, 504),
        ],
    ]
    average_table = AverageTable(spark, str(tmp_path), window_size=4, block_candles=8)
    loaded_rows, rewritten_counts = [], []
    for load_id, load in enumerate(loads):
        rewritten_counts.append(
            average_table.merge(
                table(spark, CANDLE_REVISIONS_SCHEMA, load), str(load_id)
            ).count()
        )
        loaded_rows += load
        candles_df = get_current_candles(
            table(spark, CANDLE_REVISIONS_SCHEMA, loaded_rows)
        )
        assert_same_table(
            average_table.moving_averages(), averages.moving_average(candles_df, 4)
        )
        assert_same_table(
            average_table.plain_averages().drop("candles", "priced"),
            averages.simple_average(candles_df),
        )
    assert rewritten_counts == [60, 8, 9]


def test_incremental_rsi_handles_appends_duplicates_corrections_and_backfills(
    spark, tmp_path
):
    schema = "topic string, open_time timestamp, revision bigint, close_price double"
    rng = random.Random(9)
    history = [("a", at(minute), 1, rng.uniform(5, 9)) for minute in range(0, 40, 2)]
    loads = [
        [
            *history[:15],
            ("b", at(5), 1, 1.0),
            ("b", at(6), 1, 2.0),
            ("c", at(), 1, 1.0),
        ],
        [
            *history[12:],
            ("b", at(7), 1, 4.0),
            ("b", at(8), 1, 3.0),
            ("d", at(), 1, 1.0),
        ],
        [
            ("a", at(2), 0, 99.0),
            ("a", at(31), 1, 6.0),
            ("a", at(36), 2, 7.0),
            ("b", at(), 1, 9.0),
        ],
    ]
    rsi_table = RsiTable(spark, str(tmp_path), period=3)
    loaded_rows = []
    merged_counts = []
    for load_id, load in enumerate(loads):
        merged_counts.append(
            rsi_table.merge(table(spark, schema, load), str(load_id)).count()
        )
        loaded_rows += load
        candles_df = get_latest_per_key(
            table(spark, schema, loaded_rows), ["topic", "open_time"], ["revision"]
        )
        assert_same_table(rsi_table.read(), indicators.rsi(candles_df, 3, ["topic"]))
    assert merged_counts == [18, 5 + 2 + 1, 5 + 5]


def test_publish_continues_offsets_and_is_idempotent(spark, tmp_path):
    topics = ParquetTopicStore(spark, str(tmp_path))
    for batch_id, rows in [
        ("x", [("a", 2), ("a", 1), ("A", 3)]),
        ("y", [("a", 4)]),
        ("y", [("a", 4)]),
        ("z", [("A", 5)]),
    ]:
        batch_df = table(spark, "topic string, number int", rows)
        topics.publish(
            PublishBatch(batch_df, lit(b"{}"), order=["number"], headers=["number"]),
            batch_id,
        )
    published_df = topics.read().select("topic", "msg_offset", header("number", "int"))
    assert collect_sorted_rows(published_df) == [
        ("A", 0, 3),
        ("A", 1, 5),
        ("a", 0, 1),
        ("a", 1, 2),
        ("a", 2, 4),
    ]
    assert topics.read(["A"]).count() == 2


def test_result_topic_ends_with_non_retracted_row(spark, tmp_path):
    topics = ParquetTopicStore(spark, str(tmp_path))
    rows = [("t", 1, False), ("t", 2, True)]
    topic_sink(topics, "own")(
        table(spark, "topic string, value int, retracted boolean", rows), None
    )
    assert collect_sorted_rows(get_latest_results(topics.read(), "value int")) == [
        ("analysis-own-t", 1)
    ]


def test_records_round_trip_through_kafka_schema(spark):
    input_df = table(spark, "topic string, number int", [("a", 2), ("a", 1)])
    sent_df = to_kafka(
        PublishBatch(input_df, lit(b"\xff"), order=["number"], headers=["number"])
    )
    kafka_metadata = {
        "partition": lit(3),
        "offset": monotonically_increasing_id(),
        "timestamp": lit(at()),
    }
    received_df = from_kafka(sent_df.withColumns({**kafka_metadata, "key": lit(None)}))
    assert collect_column_values(
        received_df.select("*", header("number", "int")), "number", "msg_offset"
    ) == [1, 2]
    assert set(
        collect_sorted_rows(
            received_df, "topic", "partition_no", "appended_at", "payload"
        )
    ) == {("a", 3, at(), b"\xff")}


def test_to_kafka_spreads_polls_across_tasks_and_preserves_entry_order(spark):
    entries_df = spark.range(600).selectExpr(
        "'hot' as topic", "id % 20 as poll_id", "-id as entry_index"
    )
    batch = PublishBatch(
        entries_df,
        struct("poll_id", "entry_index"),
        ["poll_id", "entry_index"],
        lanes=["poll_id"],
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        sent_rows = (
            to_kafka(batch)
            .select(spark_partition_id().alias("task"), "value.*")
            .collect()
        )
    assert len({row.task for row in sent_rows}) > 4
    for poll_id in range(20):
        poll_rows = [row for row in sent_rows if row.poll_id == poll_id]
        assert len({row.task for row in poll_rows}) == 1 and poll_rows == sorted(
            poll_rows
        )


def test_deduplication_orders_by_poll_id_before_offset(spark):
    payload = '{{"open_time": "2024-01-01T00:00:00", "close": {}}}'
    rows = [
        (
            "t",
            0,
            -poll_id,
            at(),
            None,
            payload.format(poll_id).encode(),
            {"poll_id": str(poll_id)},
        )
        for poll_id in (9, 10)
    ]
    assert collect_sorted_rows(
        get_latest_closes(table(spark, RECORD_SCHEMA, rows)), "close_price"
    ) == [(10.0,)]
    assert collect_sorted_rows(
        records.compact(table(spark, RECORD_SCHEMA, rows)), "msg_offset"
    ) == [(-10,)]


def test_consumer_options_are_built_from_broker_url(spark):
    options = open_topics(spark, "kafka://broker.invalid:9092").consumer_options(
        ["a", "b"], since=at()
    )
    assert options["kafka.bootstrap.servers"] == "broker.invalid:9092"
    assert (options["subscribe"], options["startingTimestamp"]) == (
        "a,b",
        "1704067200000",
    )


def test_compaction_preserves_bytes_and_is_idempotent(spark, awkward_dir):
    records_df = read_table(spark, awkward_dir, "topic_records")
    compacted_df = records.compact(records_df).select(*records_df.columns)
    assert set(collect_sorted_rows(compacted_df)) < set(collect_sorted_rows(records_df))
    assert set(collect_sorted_rows(records.compact(compacted_df), "superseded")) == {
        (0,)
    }


@pytest.mark.parametrize(
    "statuses, calls",
    [
        ([None, 429, 200], 3),
        ([503, 503, 503, 200], 3),
        ([400, 200], 1),
        ([200, 200], 1),
    ],
)
def test_endpoint_retries_only_transient_failures(statuses, calls):
    urls = []

    def transport(url, timeout_seconds):
        urls.append(url)
        return statuses[len(urls) - 1], "body"

    endpoint = Endpoint(exchange.CANDLE_ENDPOINT, pause_seconds=0, transport=transport)
    assert endpoint.poll("É1", "1M", 7)[1:] == (statuses[calls - 1], "body")
    assert urls == ["/klines?symbol=%C3%891&interval=1M&limit=7"] * calls


def test_fetch_url_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "slow down", {}, io.BytesIO(b"later"))

    monkeypatch.setattr(exchange, "urlopen", raise_http_error)
    assert exchange.fetch_url("https://exchange.invalid", 1) == (429, "later")


def test_poll_once_records_failures_skips_paused_streams_and_assigns_increasing_ids(
    spark, tmp_path
):
    (tmp_path / "A-1m-100").write_text("[[1]]")
    client = HttpExchange(
        Endpoint(tmp_path.as_uri() + "/{symbol}-{interval}-{limit}", pause_seconds=0),
        tasks=2,
    )
    subscriptions_df = table(
        spark,
        SUBSCRIPTIONS_SCHEMA,
        [
            (subscription_id, at(), symbol, None, None)
            for subscription_id, symbol in enumerate("aAb-")
        ],
    )
    command_rows = [
        (1, at(), "venue-b-1m", "start", None),
        (2, at(), "venue-b-1m", "pause", None),
    ]
    commands_df = table(spark, STREAM_COMMANDS_SCHEMA, command_rows)

    first_df = poll_once(subscriptions_df, client, f"{tmp_path}/landed")
    second_df = poll_once(subscriptions_df, client, f"{tmp_path}/landed", commands_df)

    assert collect_sorted_rows(first_df, "symbol", "http_status", "body") == [
        ("A", 200, "[[1]]"),
        ("B", None, None),
    ]
    assert collect_column_values(first_df.union(second_df), "symbol", "poll_id") == [
        "A",
        "B",
        "A",
    ]
    assert (
        collect_sorted_rows(
            poll_once(
                subscriptions_df,
                client,
                f"{tmp_path}/landed",
                commands_df,
                only_due=True,
            )
        )
        == []
    )


def test_poll_once_records_response_from_successful_retry(spark, tmp_path):
    responses = iter([(None, None), (503, "busy"), (200, "[[1]]")])
    endpoint = Endpoint(
        exchange.CANDLE_ENDPOINT,
        pause_seconds=0,
        transport=lambda url, timeout: next(responses),
    )
    subscriptions_df = table(spark, SUBSCRIPTIONS_SCHEMA, [(1, at(), "a", None, None)])
    responses_df = poll_once(
        subscriptions_df, HttpExchange(endpoint, tasks=1), str(tmp_path)
    )
    assert collect_sorted_rows(responses_df, "http_status", "body") == [(200, "[[1]]")]
