"""Serialise and deserialise candles and other rows as UTF-8 JSON topic payloads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    isnotnull,
    length,
    lit,
    regexp_replace,
    rtrim,
    split,
    struct,
    to_json,
    try_element_at,
    when,
)

from candleworks.functions.columns import with_column_no_pushdown
from candleworks.functions.json_text import (
    STRICT_JSON_OPTIONS,
    is_object,
    json_kind,
    key_count,
    decode_utf8,
)
from candleworks.functions.names import DEFAULT_PREFIX, parse_series_topic
from candleworks.functions.times import UTC_JSON_OPTIONS, parse_iso_time
from candleworks.operators.revisions import get_latest_per_key
from candleworks.schemas import (
    APPEND_ORDER,
    CANDLE_FIELDS,
    CANDLE_TYPES,
    CANDLE_VALUE_FIELDS,
)

# Payloads name the four prices open, high, low and close; the other fields keep their column names.
PAYLOAD_KEYS = {name: name.removesuffix("_price") for name in CANDLE_FIELDS}

REVISION_ORDER_SCHEMA = "struct<poll_id: bigint, appended_at: timestamp, partition_no: int, msg_offset: bigint>"

# Producers write every field in a canonical order and format. A single regex matches and splits such payloads
# several times faster than the JSON parser, which is the fallback for all others.
_FAST_PATH_VALUE_PATTERNS = {
    "timestamp": r'"([-+:.0-9TZ]++)"',
    "double": r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+)",
    "bigint": r"(0|-?+[1-9][0-9]{0,17}+)",
}
_FAST_PATH_PAYLOAD_PATTERN = r"\{{{}\}}".format(
    ", ?+".join(
        f'"{PAYLOAD_KEYS[name]}": ?+{_FAST_PATH_VALUE_PATTERNS[dtype]}'
        for name, dtype in CANDLE_TYPES.items()
    )
)


def to_json_payload(*columns: Column | str) -> Column:
    """Serialise the columns as one JSON object, keeping null fields and writing timestamps in UTC."""
    return to_json(
        struct(*columns), {**UTC_JSON_OPTIONS, "ignoreNullFields": "false"}
    ).cast("binary")


def to_candle_payload(*extra_columns: str) -> Column:
    """Serialise any ``extra_columns``, followed by the eleven candle fields, as a payload."""
    return to_json_payload(
        *extra_columns, *(col(name).alias(key) for name, key in PAYLOAD_KEYS.items())
    )


def parse_json_payload(records: DataFrame, schema: str) -> DataFrame:
    """Parse payloads written by :func:`to_json_payload` and add their fields as columns."""
    fields = from_json(col("payload").cast("string"), schema)
    return records.select("*", inline_outer(array(fields)))


def parse_candles(
    records: DataFrame, value_fields: Sequence[str] = CANDLE_VALUE_FIELDS
) -> DataFrame:
    """Parse ``open_time`` and ``value_fields`` from each record's payload and add them as columns.

    A missing or mistyped field becomes null without affecting the others. All fields are null unless the payload
    is a single valid JSON object. Requesting fewer fields avoids the cost of converting the rest.
    """
    names = ("open_time", *value_fields)
    timestamp_fields = [name for name in names if CANDLE_TYPES[name] == "timestamp"]
    raw_types = {
        name: "string" if name in timestamp_fields else CANDLE_TYPES[name]
        for name in names
    }
    raw_values = col("_texts")
    fast_path = struct(
        *(
            get(raw_values, i).try_cast(raw_types[name]).alias(name)
            for i, name in enumerate(names)
        )
    )
    raw = records.withColumn("_texts", _extract_fields_fast_path(names)).withColumn(
        "_raw",
        when(get(raw_values, 0) != "", fast_path).otherwise(
            _parse_payload_fallback(raw_types)
        ),
    )
    timestamps = struct(
        *(parse_iso_time(col(f"_raw.{name}")).alias(name) for name in timestamp_fields)
    )
    fields = (
        f"_instants.{name}" if name in timestamp_fields else f"_raw.{name}"
        for name in names
    )
    return with_column_no_pushdown(raw, "_instants", timestamps).select(
        *records.columns, *fields
    )


def parse_series_candles(records: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Parse records from stream topics into typed candles, deriving the series key from the topic name."""
    series_records = records.withColumns(parse_series_topic(prefix=prefix)).where(
        isnotnull("interval_code")
    )
    return parse_candles(series_records)


def revision_order(records: DataFrame) -> Column:
    """Return the sort key for revisions of the same candle, as a ``REVISION_ORDER_SCHEMA`` struct.

    Polls are published concurrently, so the ``poll_id`` header takes precedence when present. Records without it,
    and records from the same poll, sort in append order.
    """
    poll_id = (
        try_element_at("headers", lit("poll_id"))
        if "headers" in records.columns
        else lit(None)
    )
    return struct(poll_id.try_cast("bigint").alias("poll_id"), *APPEND_ORDER)


def parse_candle_revisions(
    records: DataFrame, value_fields: Sequence[str] = CANDLE_VALUE_FIELDS
) -> DataFrame:
    """Return one candle revision per record with an open time, with :func:`revision_order` as ``revision``."""
    parsed = parse_candles(records, value_fields).where(isnotnull("open_time"))
    return parsed.select(
        "topic", "open_time", revision_order(records).alias("revision"), *value_fields
    )


def parse_close_revisions(records: DataFrame) -> DataFrame:
    return parse_candle_revisions(records, ("close_price",))


def topic_candles(records: DataFrame) -> DataFrame:
    """Return the latest candle revision per topic and open time, with null for any field that fails to parse."""
    return get_latest_per_key(
        parse_candle_revisions(records), ["topic", "open_time"], ["revision"]
    ).drop("revision")


def get_latest_closes(records: DataFrame) -> DataFrame:
    """Return the latest revision's close per topic and open time, or null if that close fails to parse."""
    return get_latest_per_key(
        parse_close_revisions(records), ["topic", "open_time"], ["revision"]
    ).drop("revision")


def diagnose_candles(records: DataFrame) -> DataFrame:
    """Parse records and add a ``readable_fields`` count, plus a ``reason`` if any field fails to parse."""
    readable_fields = col("readable_fields")
    json_type = json_kind(decode_utf8("payload"))
    reason = (
        when(readable_fields == len(CANDLE_FIELDS), None)
        .when(isnotnull("open_time"), "incomplete")
        .when(readable_fields > 0, "no_open_time")
        .when(coalesce(length("payload"), lit(0)) == 0, "empty")
        .when(json_type.isNull(), "not_json")
        .when(json_type != "object", "not_object")
        .otherwise("no_fields")
    )
    non_null_count = sum(isnotnull(name).cast("int") for name in CANDLE_FIELDS)
    return (
        parse_candles(records)
        .withColumn("readable_fields", non_null_count)
        .withColumn("reason", reason)
    )


def parse_json_values(records: DataFrame) -> DataFrame:
    """Add each payload's ``json_kind``, ``key_count`` and ``value_json``. All are null for invalid JSON."""
    text = decode_utf8("payload")
    json_type = col("json_kind")
    return with_column_no_pushdown(records, "json_kind", json_kind(text)).withColumns(
        {
            "key_count": when(json_type == "object", key_count(text)),
            "value_json": when(json_type.isNotNull(), text),
        }
    )


def json_frame() -> Column:
    """Build the JSON message sent to a consumer for a row of :func:`parse_json_values`.

    The message holds the topic, partition, offset and value. It is null if ``value_json`` is null.
    """
    position = struct(
        "topic",
        col("partition_no").alias("partition"),
        col("msg_offset").alias("offset"),
    )
    return concat(
        rtrim(to_json(position), lit("}")), lit(',"value":'), "value_json", lit("}")
    )


def _extract_fields_fast_path(names: Sequence[str]) -> Column:
    """Extract the named fields as strings, or empty strings if the payload does not match the fast-path pattern."""
    groups = ",".join(f"${CANDLE_FIELDS.index(name) + 1}" for name in names)
    return split(
        regexp_replace(
            col("payload").cast("string"),
            rf"(?s)\A(?:{_FAST_PATH_PAYLOAD_PATTERN}\z|.*+)",
            groups,
        ),
        ",",
    )


def _parse_payload_fallback(raw_types: Mapping[str, str]) -> Column:
    """Parse the payload with the JSON parser.

    The separate ``is_object`` check is needed because the parser treats a malformed string as a type mismatch
    and continues.
    """
    text = decode_utf8("payload")
    payload_ddl = ", ".join(
        f"{PAYLOAD_KEYS[name]}: {dtype}" for name, dtype in raw_types.items()
    )
    output_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in raw_types.items())
    return when(
        is_object(text),
        from_json(text, f"struct<{payload_ddl}>", STRICT_JSON_OPTIONS).cast(
            f"struct<{output_ddl}>"
        ),
    )
