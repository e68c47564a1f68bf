"""Tests for physical plan properties that keep queries fast on large tables."""

import re

import pytest

from candleworks.plans import analysis, candles, control, ingest, market, topics
from tests.support import configured, get_physical_plan


@pytest.fixture
def checkpointed(spark, monkeypatch):
    """Capture the physical plan at each checkpoint, since checkpointing truncates the query's lineage."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", record_plan_and_checkpoint)
    return plans


@pytest.fixture
def plan(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda query: get_physical_plan(query(spark, sample_dir))


def get_scanned_columns(physical_plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", physical_plan)
    ]


def test_deduplication_uses_partial_aggregation_and_column_pruning(plan):
    physical_plan = plan(analysis.simple_average)
    assert "partial_max_by" in physical_plan and "Sort" not in physical_plan
    assert get_scanned_columns(physical_plan) == [
        ["revision", "symbol", "interval_code", "open_time", "close_price"]
    ]


def test_interval_filter_is_pushed_down_to_scan(plan, checkpointed):
    combined_plan = "".join([plan(market.daily_vwap), *checkpointed])
    assert "EqualTo(interval_code,1m)" in combined_plan


@pytest.mark.parametrize("query", [candles.latest_candles, market.top_movers])
def test_window_group_limit_is_applied_before_shuffle(plan, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan(query))


def test_active_gate_avoids_shuffle_and_prunes_payload_column(plan):
    physical_plan = plan(control.active_gate)
    assert "Exchange hashpartitioning" not in physical_plan
    assert get_scanned_columns(physical_plan) == [
        ["topic", "partition_no", "msg_offset", "appended_at"]
    ]


def test_json_is_parsed_once_across_predicates(plan):
    assert plan(ingest.candle_decode).count("from_json") == 1
    assert plan(topics.candle_parse).count('"taker_buy_quote":') == 1


@pytest.mark.parametrize(
    "query", [analysis.rsi, analysis.macd, analysis.average_true_range]
)
def test_smoothing_uses_single_scan_equi_joins_and_no_python_udfs(
    plan, checkpointed, query
):
    combined_plan = "".join([plan(query), *checkpointed])
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", combined_plan)
    assert len(get_scanned_columns(combined_plan)) == 1
    assert combined_plan.count("AS close_before") == 1


def test_daily_volatility_uses_single_scan_and_no_joins(plan):
    physical_plan = plan(market.daily_volatility)
    assert len(get_scanned_columns(physical_plan)) == 1 and "Join" not in physical_plan
