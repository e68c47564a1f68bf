"""Tests that skew-handling operators match standard windows and joins while distributing hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    desc,
    last,
    lead,
    lit,
    row_number,
    when,
)

from candleworks import settings
from candleworks.operators import timeline
from candleworks.operators.components import connected_components
from candleworks.operators.periods import PeriodIndex
from candleworks.operators.skew import SkewAwareLookup, lookup_join
from candleworks.operators.timeline import BLOCK_COL, Timeline
from tests.support import at, configured, get_physical_plan, collect_sorted_rows, table


@pytest.fixture
def events(spark):
    """Return skewed events: most rows belong to two hot keys (one null), and most of those share a timestamp."""
    choose = random.Random(3).choice
    keys = ["hot"] * 6 + [None] * 3 + ['é"\\', "cold"]
    rows = [
        (
            choose(keys),
            at(choose([0, 5, 5, 5, 5, 9])),
            event_id,
            choose([None, None, 1, 7, -3]),
        )
        for event_id in range(200)
    ]
    return table(
        spark,
        "key string, time timestamp, number int, value int",
        [*rows, ("lone", at(), 0, None)],
    )


@pytest.mark.parametrize("direction", [asc, desc])
def test_running_values_match_standard_window_functions(events, split, direction):
    event_timeline = Timeline.of(events, ["key"], ["time", "number"])
    actual = (
        event_timeline if direction is asc else event_timeline.reversed()
    ).running(
        position=timeline.position(),
        total=timeline.total("value"),
        highest=timeline.preceding_max("value"),
        latest=timeline.latest("value"),
        previous=timeline.previous_value("value"),
        following=timeline.next_value("number"),
    )
    window = Window.partitionBy("key").orderBy(direction("time"), direction("number"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = events.select(
        "*",
        row_number().over(window),
        F.sum("value").over(window),
        F.max("value").over(preceding_window),
        last("value", True).over(window),
        last("value", True).over(preceding_window),
        lead("number").over(window),
    )
    assert collect_sorted_rows(actual.rows) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("reach", [1, 25])
def test_trailing_windows_span_multiple_blocks(events, split, reach):
    def build_trailing_columns(window):
        return {"recent": collect_list("number").over(window.rowsBetween(-reach, 0))}

    actual = Timeline.of(events, ["key"], ["time", "number"]).trailing(
        reach, build_trailing_columns
    )
    expected_df = events.withColumns(
        build_trailing_columns(Window.partitionBy("key").orderBy("time", "number"))
    )
    assert collect_sorted_rows(actual.rows) == collect_sorted_rows(expected_df)


def test_hot_key_with_identical_timestamps_is_split_into_balanced_blocks(spark):
    skewed_df = spark.range(600_000).select(
        when(col("id") < 200_000, -1).otherwise(col("id") % 1000).alias("key"),
        lit(at()).alias("time"),
        "id",
    )
    with configured(
        spark, {settings.HOT_KEY_ROWS.key: 1000, "spark.sql.shuffle.partitions": 100}
    ):
        blocked_df = Timeline.of(skewed_df, ["key"], ["time", "id"]).blocked
    assert (
        blocked_df.groupBy("key", BLOCK_COL).count().agg(F.max("count")).first()[0]
        < 2500
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_standard_join(spark, events, split, how):
    labels_df = table(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("cold", 3), ("unused", 4), (None, 5)],
    )
    joined_df = lookup_join(events, labels_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        events.join(labels_df, "key", how)
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    with configured(spark, {settings.BROADCAST_BYTES.key: 1000}):
        assert SkewAwareLookup(
            table(spark, "key string, text string", [("a", "x")]), ["key"]
        ).fits_broadcast
        assert not SkewAwareLookup(
            table(spark, "key string, text string", [("a", "x" * 1000)]), ["key"]
        ).fits_broadcast


def test_period_index_matches_events_to_containing_periods(spark):
    rng = random.Random(5)
    periods = []
    for period_id in range(80):
        start, duration = rng.randrange(200), rng.choice([0, 1, 1, 2, 5, 150, None])
        periods.append(
            (
                rng.choice("aab"),
                period_id,
                at(start),
                None if duration is None else at(start + duration),
            )
        )
    periods.append(("open", 80, at(100), None))
    events = [
        (key, at(minute))
        for key in ("a", "b", "open", "unknown")
        for minute in (-(10**6), *range(-1, 360), 10**6)
    ]

    schema = "key string, number int, valid_from timestamp, valid_to timestamp"
    index = PeriodIndex(table(spark, schema, periods), "key")
    matched_df = index.match(table(spark, "key string, time timestamp", events), "time")

    assert collect_sorted_rows(matched_df) == sorted(
        (key, time, period_id)
        for key, time in events
        for period_key, period_id, start, end in periods
        if key == period_key and start <= time and (end is None or time < end)
    )


def test_connected_components_of_chain_star_and_isolated_node(spark):
    edges = [(node, node + 1) for node in range(11)] + [
        (20, leaf) for leaf in range(13, 20)
    ]
    labelled_df = connected_components(
        spark.range(21), "id", table(spark, "a bigint, b bigint", edges)
    )
    component_stats_df = (
        labelled_df.groupBy("component")
        .agg(F.min("id"), F.max("id"), count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(component_stats_df) == [
        (0, 11, 12),
        (12, 12, 1),
        (13, 20, 8),
    ]
