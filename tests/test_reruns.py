"""Tests that rerunning a query on the same output directory neither duplicates nor skips records."""

import shutil

import pyarrow.parquet as pq
import pytest

from candleworks.plans import analysis, candles, control, ingest, live, logs, topics
from candleworks.plans.catalog import get_reference_sql
from candleworks.settings import REPLAY_PARTITION_BYTES
from candleworks.sources.tables import ARRIVAL_ORDER, stream_ordered_batches
from candleworks.streaming.clients import RateLimitJob, SubscriberSessionJob
from candleworks.streaming.logs import ErrorAlertJob
from candleworks.streaming.trades import TradeCandleJob
from tests.support import assert_same_table, configured, run_sql


@pytest.mark.parametrize(
    "query",
    [
        ingest.subscribed_ingest,
        topics.message_publish,
        topics.topic_compaction,
        analysis.moving_average_refresh,
        live.final_candles,
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, tmp_path, query):
    first_result = query(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_table(query(spark, awkward_dir, str(tmp_path)), first_result)


def test_repeated_backfill_is_noop(spark, awkward_dir, tmp_path):
    assert candles.late_candle_backfill(spark, awkward_dir, str(tmp_path)).count() > 0
    assert candles.late_candle_backfill(spark, awkward_dir, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "query, job, name",
    [
        (control.rate_limit_stream, RateLimitJob, "api_requests"),
        (control.subscriber_sessions_stream, SubscriberSessionJob, "subscriber_events"),
        (live.streaming_bars, TradeCandleJob, "trade_ticks"),
        (logs.log_error_alerts, ErrorAlertJob, "log_entries"),
    ],
)
def test_restart_with_different_partitioning_and_interleaved_files_matches_sql(
    spark, awkward_dir, tmp_path, query, job, name
):
    rows = pq.read_table(f"{awkward_dir}/{name}.parquet").sort_by(
        [(key, "ascending") for key in ARRIVAL_ORDER[name]]
    )
    (tmp_path / f"{name}.parquet").mkdir()

    def write_interleaved_files(batch, prefix):
        for part in range(4):
            pq.write_table(
                batch[part::4], tmp_path / f"{name}.parquet/{prefix}-{part}.parquet"
            )

    write_interleaved_files(rows[: len(rows) // 2], "first")
    with configured(
        spark, {"spark.sql.shuffle.partitions": 2, REPLAY_PARTITION_BYTES.key: 100}
    ):
        job(spark, f"{tmp_path}/job").run(
            stream_ordered_batches(spark, str(tmp_path), name)
        )
    write_interleaved_files(rows[len(rows) // 2 :], "second")
    with configured(spark, {"spark.sql.shuffle.partitions": 5}):
        assert_same_table(
            query(spark, str(tmp_path), f"{tmp_path}/job"),
            run_sql(get_reference_sql(query), awkward_dir),
        )


def test_rerun_raises_when_source_table_has_new_files(spark, awkward_dir, tmp_path):
    messages_dir = shutil.copytree(
        f"{awkward_dir}/outbound_messages.parquet",
        tmp_path / "outbound_messages.parquet",
    )
    topics.message_publish(spark, str(tmp_path), f"{tmp_path}/job")
    shutil.copy(messages_dir / "0.parquet", messages_dir / "more.parquet")
    with pytest.raises(ValueError, match="use a new folder"):
        topics.message_publish(spark, str(tmp_path), f"{tmp_path}/job")
