"""Tests for exchange response decoding and candle payload serialization. Malformed inputs are synthetic."""

import json

from pyspark.sql.functions import isnotnull
from candleworks.operators import payloads
from candleworks.plans.topics import candle_encode
from candleworks.schemas import (
    CANDLE_FIELDS,
    CANDLE_REVISIONS_SCHEMA,
    FEED_RESPONSES_SCHEMA,
    TOPIC_RECORDS_SCHEMA,
)
from tests.support import at, make_candle_revision, collect_sorted_rows, run_sql, table

ENTRY = [
    1704067200000,
    "42283.58",
    "42298.62",
    42261.02,
    "42298.61",
    "35.5",
    "1704067259999",
    "1.5e6",
    1327,
    "23",
    "9",
]
CANDLE = (
    at(),
    42283.58,
    42298.62,
    42261.02,
    42298.61,
    35.5,
    at(seconds=59.999),
    1.5e6,
    1327,
    23.0,
    9.0,
)
PAYLOAD = {
    **dict(zip(payloads.PAYLOAD_KEYS.values(), CANDLE)),
    "open_time": "2024-01-01T00:00:00",
    "close_time": "2024-01-01T00:00:59.999000",
}


def make_records_df(spark, texts):
    encoded = [text.encode() if isinstance(text, str) else text for text in texts]
    records = [
        ("venue-a-1m", 0, offset, at(), None, payload)
        for offset, payload in enumerate(encoded)
    ]
    return table(spark, TOPIC_RECORDS_SCHEMA, records)


def test_regex_fast_path_matches_json_parser(spark):
    values = [
        "0",
        "-0.0",
        "01",
        "1.",
        ".5",
        "1e5",
        "1E-400",
        "+1",
        "-",
        "1" * 19,
        "9" * 19,
        "NaN",
        '"1"',
        '""',
        "null",
    ]
    values += ['"2024-01-01T00:00:00Z"', '"2024"', '"unclosed\n']
    texts = [
        json.dumps({**PAYLOAD, key: "?"}).replace('"?"', value)
        for key in PAYLOAD
        for value in values
    ]
    unpadded_rows, padded_rows = (
        collect_sorted_rows(
            payloads.parse_candles(
                make_records_df(spark, [padding + text for text in texts])
            ).drop("payload")
        )
        for padding in ("", " ")
    )
    assert unpadded_rows == padded_rows


def test_payload_round_trip_preserves_boundary_values(spark):
    numeric_limits = {
        "open_price": 5e-324,
        "high_price": 1.7976931348623157e308,
        "volume": 0.1 + 0.2,
        "trades": -(2**63),
    }
    time_limits = {
        "open_time": at().replace(year=1),
        "close_time": at(seconds=-1e-6).replace(year=9999),
    }
    revisions_df = table(
        spark,
        CANDLE_REVISIONS_SCHEMA,
        [
            make_candle_revision(0, 2e23, **numeric_limits, **time_limits),
            make_candle_revision(0, None, open_time=None),
        ],
    )
    parsed_df = payloads.parse_candles(
        revisions_df.select(payloads.to_candle_payload().alias("payload"))
    )
    assert collect_sorted_rows(parsed_df, *CANDLE_FIELDS) == collect_sorted_rows(
        revisions_df, *CANDLE_FIELDS
    )


def test_published_candles_round_trip_with_contiguous_offsets(
    spark, awkward_dir, split
):
    published_df = candle_encode(spark, awkward_dir)
    expected_sql = f"""
        select revision, 'venue-' || lower(symbol) || '-' || interval_code as topic,
            row_number() over (partition by topic order by revision) - 1, {", ".join(CANDLE_FIELDS)}
        from candle_revisions"""
    assert collect_sorted_rows(published_df.drop("payload")) == collect_sorted_rows(
        run_sql(expected_sql, awkward_dir)
    )
    for (text,) in collect_sorted_rows(
        published_df.where(isnotnull("open_time")), "payload"
    ):
        assert list(json.loads(text)) == list(PAYLOAD) and json.loads(text)[
            "open_time"
        ].endswith("Z")
