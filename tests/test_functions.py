"""Tests for timestamp, interval bucket, naming and strict JSON functions against pure Python references."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from candleworks.functions import intervals, json_text, names, times
from tests.support import collect_sorted_rows, table

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
JSON_KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=6,
)


def evaluate_expression(spark, expression, data_type, values):
    input_df = table(spark, f"place int, value {data_type}", list(enumerate(values)))
    results = (
        input_df.select("place", expression(col("value")).alias("result"))
        .toArrow()
        .sort_by("place")
    )
    return results["result"].to_pylist()


def compute_reference_bucket(time, code):
    if code == "1M":
        start = datetime(time.year, time.month, 1, tzinfo=UTC)
        return start, (start + timedelta(days=32)).replace(day=1)
    duration = timedelta(microseconds=intervals.INTERVAL_MICROS[code])
    if code == "1w":
        start = datetime(time.year, time.month, time.day, tzinfo=UTC) - timedelta(
            days=time.weekday()
        )
    else:
        start = EPOCH + (time - EPOCH) // duration * duration
    return start, start + duration


def plain_kind(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return JSON_KINDS.get(
            type(json.loads(text, parse_constant=reject_constant)), "null"
        )
    except ValueError:
        return None


def test_buckets_for_all_intervals_at_calendar_boundaries(spark):
    days = [(1500, 3, 1), (1970, 1, 1), (2024, 1, 1), (2024, 3, 1), (2024, 3, 10, 6)]
    boundaries = [datetime(*day, tzinfo=UTC) for day in days]
    cases = [
        (boundary + timedelta(microseconds=offset), code)
        for boundary in boundaries
        for offset in (-1, 0)
        for code in intervals.INTERVAL_CODES
    ]
    code = col("code")
    index = intervals.bucket_index("time", code)
    actual_df = table(spark, "time timestamp, code string", cases).select(
        "*",
        intervals.bucket_start(index, code),
        intervals.bucket_start(index + 1, code),
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (*case, *compute_reference_bucket(*case)) for case in cases
    )


def test_closing_deadline_is_null_for_unknown_interval_codes(spark):
    codes = ["1H", "", None, "1M"]
    deadlines = evaluate_expression(
        spark,
        lambda code: intervals.closing_deadline(lit(EPOCH), code),
        "string",
        codes,
    )
    assert deadlines == [None, None, None, datetime(1970, 4, 1, tzinfo=UTC)]


@pytest.mark.parametrize(
    "source, target, expected",
    [
        ("1m", "1M", True),
        ("8h", "1w", True),
        ("1d", "3d", True),
        ("1w", "1w", True),
        ("3m", "5m", False),
        ("3d", "1w", False),
        ("1w", "1M", False),
        ("1h", "1m", False),
    ],
)
def test_is_nested_interval(source, target, expected):
    assert intervals.is_nested_interval(source, target) is expected


def test_parses_only_valid_iso_timestamps(spark):
    noon = datetime(2024, 2, 29, 12, tzinfo=UTC)
    valid = [
        "2024-02-29T12:00:00",
        "2024-02-29T12:00:00.000000000Z",
        "2024-02-29T13:30:00+01:30",
        "2024-02-29T12:00",
        "2024-02-29T07:00-05",
    ]
    invalid = [
        "2024",
        "2024-02-29",
        " 2024-02-29T12:00:00",
        "2024-02-29T12:00:00\n",
        "2023-02-29T12:00:00",
        "now",
        None,
    ]
    assert evaluate_expression(
        spark, times.parse_iso_time, "string", valid + invalid
    ) == [noon] * len(valid) + [None] * len(invalid)


def test_iso_text_omits_fractional_seconds_only_when_zero(spark):
    timestamps = [
        EPOCH,
        EPOCH - timedelta(microseconds=1),
        datetime(2024, 3, 10, 2, 30, 0, 250000, tzinfo=UTC),
    ]
    expected = [timestamp.replace(tzinfo=None).isoformat() for timestamp in timestamps]
    assert (
        evaluate_expression(spark, times.iso_text, "timestamp", timestamps) == expected
    )


def test_parse_series_topic_requires_exact_stream_id(spark):
    topics = [
        "x.y-é1-1M",
        "x.y-a-1H",
        "x.y--1m",
        "x.y-a-b-1m",
        "xzy-a-1m",
        "x.y-a-1m\n",
    ]
    actual = evaluate_expression(
        spark,
        lambda topic: array(*names.parse_series_topic(topic, "x.y").values()),
        "string",
        topics,
    )
    assert actual == [["É1", "1M"]] + [[None, None]] * 5


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(JSON_VALUES, min_size=20, max_size=20))
def test_json_kind_matches_python_on_valid_and_malformed_json(spark, values):
    valid_texts = [json.dumps(value, ensure_ascii=False) for value in values]
    # The malformed variants are synthetic.
    templates = ["{}", " {}\n", "{} x", "{0}{0}", "{0},{0}]", "{},null]", '{},"0"]']
    texts = [
        template.format(text) for text in valid_texts for template in templates
    ] + [text[:-1] for text in valid_texts]
    texts += ["{'a': 1}", "NaN", '{"a": Infinity}', "[1,]", '"\t"', "+1", "\ufeff{}"]
    assert evaluate_expression(spark, json_text.json_kind, "string", texts) == list(
        map(plain_kind, texts)
    )


def test_top_level_fields_decodes_escapes_and_keeps_last_duplicate_key(spark):
    long_text = 'say \\"\n' * 20_000
    text = '{"a": "x", "\\u0061": 1e999, "b": {"c": 1, "c": 2}, "n": null, "q": "1", "long": '
    text += json.dumps(long_text) + "}"
    (fields,) = evaluate_expression(spark, json_text.top_level_fields, "string", [text])
    assert sorted(tuple(field.values()) for field in fields) == [
        ("a", "number", None),
        ("b", "object", None),
        ("long", "string", long_text),
        ("n", "null", None),
        ("q", "string", "1"),
    ]
