"""Example-based tests for subscriptions, the stream lifecycle and rate limiting."""

import random

import numpy as np
import pytest
from candleworks.operators import registry
from candleworks.schemas import STREAM_COMMANDS_SCHEMA, SUBSCRIPTIONS_SCHEMA
from tests.support import at, collect_sorted_rows, table


def compute_reference_window_counts(request_times, rate):
    """Compute the expected ``in_window`` counts by rate limiting requests sequentially. Times are in seconds."""
    admitted_times, counts = [], []
    for request_time in request_times:
        counts.append(
            sum(
                request_time - admitted_time < rate.seconds
                for admitted_time in admitted_times
            )
        )
        admitted_times += [request_time] * (counts[-1] < rate.limit)
    return counts


def request(request_no, offset_seconds, client="key", route="list", **fields):
    return {
        "request_id": request_no,
        "requested_at": at(seconds=offset_seconds),
        "client_id": client,
        "route": route,
        **fields,
    }


def test_ignores_commands_before_first_start_and_after_stop(spark):
    commands_by_second = {
        0: "stop",
        10: "start",
        20: "pause",
        25: "start",
        30: "resume",
        31: "resume",
        40: "stop",
        50: "resume",
    }
    command_rows = [
        (second, at(0, second), "s", command, None)
        for second, command in commands_by_second.items()
    ]
    commands_df = table(spark, STREAM_COMMANDS_SCHEMA, command_rows)
    record_seconds = (5, 10, 20, 27, 35, 40, 55)
    records_df = table(
        spark,
        "topic string, appended_at timestamp",
        [("s", at(0, second)) for second in record_seconds],
    )

    assert collect_sorted_rows(registry.registry(commands_df)) == [
        ("s", "stopped", None, None, None, at(0, 10), at(0, 40))
    ]
    assert collect_sorted_rows(
        registry.filter_active_records(records_df, commands_df), "appended_at"
    ) == [(at(0, 10),), (at(0, 35),)]
