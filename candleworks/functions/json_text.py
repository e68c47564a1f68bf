"""Strict JSON parsing with Spark's built-in parser.

``from_json`` stops after the first value, so it accepts ``{"a": 1} junk`` and concatenated messages. To
check that the input is exactly one value, it is parsed as the first element of a two-element array whose
second element is a sentinel containing the input's hash. The sentinel is read back only if the parser consumed
the entire input, and using the hash prevents the input from forging it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    call_function,
    coalesce,
    concat,
    contains,
    from_json,
    get,
    isnotnull,
    json_object_keys,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
)

from candleworks.functions.columns import map_lookup, bind_once

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def decode_utf8(payload: Column | str) -> Column:
    """Decode a binary payload, returning null if it is not valid UTF-8."""
    return try_validate_utf8(call_function("string", payload))


def parse_strict_json(text: Column, schema: str, sentinel_template: str) -> Column:
    """Parse ``text`` as ``schema``, returning null unless it is exactly one JSON value matching the schema.

    ``sentinel_template`` is JSON of the same schema with one ``"%s"`` placeholder for the sentinel.
    """
    prefix, suffix = sentinel_template.split("%s")
    sentinel = F.hex(xxhash64(text))
    wrapped = concat(lit("["), text, lit(f",{prefix}"), sentinel, lit(f"{suffix}]"))

    def unwrap_if_valid(pair: Column) -> Column:
        return when(
            (array_size(pair) == 2) & contains(get(pair, 1).cast("string"), sentinel),
            get(pair, 0),
        )

    return bind_once(
        from_json(wrapped, f"array<{schema}>", STRICT_JSON_OPTIONS), unwrap_if_valid
    )


def is_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON object. The result is never null."""
    return isnotnull(
        parse_strict_json(text, "struct<__seal: string>", '{"__seal":"%s"}')
    )


def json_kind(text: Column) -> Column:
    """Return the JSON type of ``text``: object, array, string, number, boolean or null.

    The result is SQL null unless ``text`` is exactly one JSON value.
    """
    return (
        when(is_object(text), "object")
        .when(text.rlike(r"\A[ \t\r\n]*null[ \t\r\n]*\z"), "null")
        .when(
            isnotnull(parse_strict_json(text, "string", '"%s"')),
            _infer_json_type(regexp_extract(text, r"\S", 0), '"'),
        )
    )


def key_count(json_object: Column) -> Column:
    """Count the distinct top-level keys of a JSON object."""
    return array_size(array_distinct(json_object_keys(json_object)))


def top_level_fields(json_object: Column) -> Column:
    """Return a JSON object's top-level fields as ``array<struct<field_name, json_kind, text>>``.

    ``text`` is set only for strings, and duplicate keys keep their last value. ``"1"`` and ``1`` would be
    indistinguishable when parsed as strings, so every string literal is prefixed with ``s`` before parsing.
    The variant type would preserve JSON types, but it rejects objects with duplicate keys.
    """
    tagged_json = regexp_replace(json_object, _STRING_LITERAL, '"s$1"')
    entries = map_entries(
        from_json(tagged_json, "map<string, string>", STRICT_JSON_OPTIONS)
    )

    def to_field_struct(entry: Column) -> Column:
        first_char = coalesce(substring(entry["value"], 1, 1), lit("n"))
        return struct(
            substr(entry["key"], lit(2)).alias("field_name"),
            _infer_json_type(first_char, "s").alias("json_kind"),
            when(first_char == "s", substr(entry["value"], lit(2))).alias("text"),
        )

    def deduplicate_keys(reversed_entries: Column) -> Column:
        keys = reversed_entries["key"]
        return when(
            size(array_distinct(keys)) == size(keys), reversed_entries
        ).otherwise(
            F.filter(
                reversed_entries,
                lambda entry, index: array_position(keys, entry["key"]) == index + 1,
            )
        )

    return transform(bind_once(reverse(entries), deduplicate_keys), to_field_struct)


def _infer_json_type(first_char: Column, string_marker: str) -> Column:
    return coalesce(
        map_lookup(first_char, {**_TYPE_BY_FIRST_CHAR, string_marker: "string"}),
        lit("number"),
    )
