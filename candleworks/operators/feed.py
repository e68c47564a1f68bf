"""Parse exchange responses: JSON arrays of entries, each a positional array of candle fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    forall,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    timestamp_millis,
    to_json,
    unix_micros,
    when,
)

from candleworks.functions.columns import with_column_no_pushdown
from candleworks.functions.intervals import nominal_duration
from candleworks.functions.json_text import parse_strict_json
from candleworks.functions.names import DEFAULT_PREFIX, stream_id
from candleworks.functions.times import (
    DAY,
    SECOND,
    floor_div,
    seconds_between,
    add_micros,
)
from candleworks.operators.revisions import get_latest_per_key
from candleworks.operators.skew import lookup_join
from candleworks.operators.timeline import Timeline, latest
from candleworks.schemas import CANDLE_FIELDS, CANDLE_TYPES, SERIES_KEY
from candleworks.storage import checkpoint

HTTP_ERROR = "http_error"
NOT_AN_ARRAY = "not_an_array"
WHOLE_RESPONSE_INDEX = -1
ENTRY_ORDER = ("poll_id", "entry_index")

# Delay before retrying a failed poll.
RETRY_SECONDS = 5

REJECTS_SCHEMA = (
    "poll_id bigint, entry_index int, symbol string, interval_code string, reason string, bad_position int, "
    "raw_text string"
)

# Supported timestamp range: the start of year 1 to the end of year 9999.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999

# A cast alone would also accept padded strings, "1d", hexadecimal floats and "NaN".
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_NUMBER_PATTERN = r"\A[\d.eE+-]+\z"


def deduplicate_polls(responses: DataFrame) -> DataFrame:
    return responses.dropDuplicates(["poll_id"])


def poll_week() -> Column:
    """Return a poll's weekly partition key. A redelivered response has the same timestamp, and so the same key."""
    return floor_div(unix_micros("polled_at"), 7 * DAY)


def is_permanent_failure() -> Column:
    """Return whether the status is non-retryable (4xx other than 429), as for a series the exchange does not list."""
    return (
        col("http_status").between(400, 499) & (col("http_status") != 429)
    ).eqNullSafe(True)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each body into string ``entries``, or set ``failure`` to the reason the whole response is invalid."""
    is_success = col("http_status").between(200, 299).eqNullSafe(True)
    parsed = with_column_no_pushdown(
        responses,
        "entries",
        parse_strict_json(col("body"), "array<array<string>>", '[["%s"]]'),
    )
    all_arrays = forall("entries", lambda entry: entry.isNotNull()).eqNullSafe(True)
    validated = parsed.withColumn(
        "failure", when(~is_success, HTTP_ERROR).when(~all_arrays, NOT_AN_ARRAY)
    )
    is_valid = isnull("failure")
    return validated.withColumns(
        {
            "entries": when(is_valid, col("entries")),
            "body": when(~is_valid, col("body")),
        }
    )


def explode_entries(parsed: DataFrame, keep_last: Column | None = None) -> DataFrame:
    """Return one row per ``entry`` with its ``entry_index``, and one row with index -1 per failed response.

    If ``keep_last`` is given, keep only that many entries from the end of each body.
    """
    start_index = lit(0) if keep_last is None else array_size("entries") - keep_last
    other_columns = [name for name in parsed.columns if name != "entries"]
    exploded = parsed.withColumn("first_kept", start_index).select(
        *other_columns,
        "first_kept",
        posexplode_outer("entries").alias("entry_index", "entry"),
    )
    filtered = exploded.where(
        isnotnull("failure") | (col("entry_index") >= col("first_kept"))
    )
    return filtered.drop("first_kept").fillna(WHOLE_RESPONSE_INDEX, "entry_index")


def decode(responses: DataFrame, keep_last: Column | None = None) -> DataFrame:
    """Decode responses into typed candle rows, with a ``reason`` on invalid entries and failed responses."""
    entries = typed = explode_entries(parse_responses(responses), keep_last)
    # One projection per data type keeps each generated method small enough for the JVM to compile.
    for dtype in dict.fromkeys(CANDLE_TYPES.values()):
        names = [name for name in CANDLE_FIELDS if CANDLE_TYPES[name] == dtype]
        fields = (
            _parse_as_type(get("entry", CANDLE_FIELDS.index(name)), dtype).alias(name)
            for name in names
        )
        typed = with_column_no_pushdown(typed, f"_{dtype}", struct(*fields))
    typed = typed.select(
        *entries.columns, *(f"_{dtype}.{name}" for name, dtype in CANDLE_TYPES.items())
    )
    has_all_fields = array_size("entry") >= len(CANDLE_FIELDS)
    first_null = coalesce(
        *(when(isnull(name), index) for index, name in enumerate(CANDLE_FIELDS))
    )
    reason = coalesce(
        "failure",
        when(~has_all_fields, "too_short").when(first_null.isNotNull(), "bad_number"),
    )
    validated = typed.withColumns(
        {"reason": reason, "bad_position": when(has_all_fields, first_null)}
    )
    raw_text = when(isnotnull("reason"), coalesce(to_json("entry"), "body"))
    return validated.withColumn("raw_text", raw_text).drop("body", "entry", "failure")


def sound(decoded: DataFrame) -> DataFrame:
    """Return the valid candles from the output of :func:`decode`."""
    return decoded.where(isnull("reason")).drop("reason", "bad_position", "raw_text")


def select_rejects(decoded: DataFrame) -> DataFrame:
    """Return the failed responses and invalid entries from the output of :func:`decode`, with their raw text."""
    return decoded.where(isnotnull("reason")).select(
        *ENTRY_ORDER, *SERIES_KEY, "reason", "bad_position", "raw_text"
    )


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no fraction or exponent. Return null for any other text."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def extract_fetched_entries(responses: DataFrame) -> DataFrame:
    """Return each series' ``outcome`` and the last ``candle_limit`` raw ``entries`` of its response, valid or not."""
    outcome = (
        when(isnull("poll_id"), "no_response")
        .when(col("failure") == NOT_AN_ARRAY, "bad_body")
        .otherwise(coalesce("failure", lit("ok")))
    )
    offset = greatest(array_size("entries") - col("candle_limit"), lit(0))
    entries = F.slice("entries", offset + 1, col("candle_limit"))
    return parse_responses(responses).select(
        *SERIES_KEY,
        "subscription_id",
        "poll_id",
        outcome.alias("outcome"),
        entries.alias("entries"),
    )


def schedule_next_polls(
    subscriptions: DataFrame, responses: DataFrame, retry_seconds: int = RETRY_SECONDS
) -> DataFrame:
    """Add ``due_at``, the next poll time, to each subscribed series.

    A poll is due one interval after a success or ``retry_seconds`` after a failure, and never before
    ``requested_at``. After a permanent failure, ``due_at`` is null unless the series has since been requested again.
    """
    last_polls = parse_responses(
        get_latest_per_key(responses, SERIES_KEY, ["poll_id"])
    ).select(
        *SERIES_KEY,
        col("polled_at").alias("last_polled_at"),
        isnotnull("failure").alias("last_failed"),
        is_permanent_failure().alias("refused"),
    )
    delay = when(col("last_failed"), retry_seconds * SECOND).otherwise(
        nominal_duration(col("interval_code"))
    )
    stop_polling = col("refused") & (col("last_polled_at") >= col("requested_at"))
    due_at = when(stop_polling, None).otherwise(
        greatest("requested_at", add_micros("last_polled_at", delay))
    )
    return (
        subscriptions.join(last_polls, list(SERIES_KEY), "left")
        .withColumn("due_at", due_at)
        .drop("refused")
    )


def detect_outages(responses: DataFrame) -> DataFrame:
    """Find each series' runs of consecutive failed polls by grouping failures on the next successful poll."""
    order_by = ("polled_at", "poll_id")
    polls = (
        parse_responses(responses)
        .select(*SERIES_KEY, *order_by, isnotnull("failure").alias("failed"))
        .distinct()
    )
    polls_desc = Timeline.of(checkpoint(polls), SERIES_KEY, order_by).reversed()
    failures = polls_desc.running(
        recovery=latest(when(~col("failed"), struct(*order_by)))
    ).rows.where("failed")
    outages = failures.groupBy(*SERIES_KEY, "recovery").agg(
        F.min(struct(*order_by)).alias("first"), count("*").alias("failed_polls")
    )
    return outages.select(
        col("first.poll_id").alias("first_poll_id"),
        *SERIES_KEY,
        col("first.polled_at").alias("began_at"),
        "failed_polls",
        col("recovery.polled_at").alias("recovered_at"),
        seconds_between("first.polled_at", "recovery.polled_at").alias("seconds"),
    )


def reconcile(
    responses: DataFrame, topic_closes: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Compare each candle's latest close from the exchange with its published close, for polled topics only."""
    join_keys = ["topic", "open_time"]
    entries = sound(decode(responses)).select(
        stream_id(prefix=prefix).alias("topic"),
        "open_time",
        *ENTRY_ORDER,
        col("close_price").alias("feed_close"),
    )
    polled = checkpoint(
        get_latest_per_key(entries, join_keys, ENTRY_ORDER).drop(*ENTRY_ORDER)
    )
    published = lookup_join(
        topic_closes, polled.select("topic").distinct(), ["topic"], "left_semi"
    ).select(
        *join_keys, col("close_price").alias("topic_close"), lit(True).alias("on_topic")
    )
    match_status = (
        when(isnull("on_topic"), "feed_only")
        .when(isnull("feed_close"), "topic_only")
        .when(col("feed_close") == col("topic_close"), "same")
        .otherwise("differs")
    )
    return (
        polled.join(published, join_keys, "full")
        .withColumn("verdict", match_status)
        .drop("on_topic")
    )


def _parse_as_type(text: Column, dtype: str) -> Column:
    if dtype == "double":
        number = text.try_cast("double")
        return when(
            (F.abs(number) < float("inf")) & text.rlike(_NUMBER_PATTERN), number
        )
    integer = parse_integer(text)
    if dtype == "timestamp":
        return timestamp_millis(
            when(integer.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), integer)
        )
    return integer
