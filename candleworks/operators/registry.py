"""Stream lifecycle state, derived from the command log.

Commands apply in ``(issued_at, command_id)`` order. The first start activates a stream, pause and resume change
its status, and the first stop after that start terminates it permanently. Every other command is a no-op.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    unix_micros,
    when,
)

from candleworks.functions.columns import map_lookup
from candleworks.functions.intervals import nominal_duration
from candleworks.functions.times import MINUTE, SECOND, seconds_between
from candleworks.operators.periods import PeriodIndex
from candleworks.operators.skew import SkewAwareLookup, lookup_join
from candleworks.operators.timeline import (
    Timeline,
    next_value,
    preceding_max,
    position,
    previous_value,
)
from candleworks.storage import checkpoint

START = "start"
STOP = "stop"
ACTIVE = "active"

# Maps each command to the resulting stream status.
STATUS_BY_COMMAND = {
    START: ACTIVE,
    "pause": "paused",
    "resume": ACTIVE,
    STOP: "stopped",
}
FOLLOW_UP_COMMANDS = tuple(command for command in STATUS_BY_COMMAND if command != START)

REGISTRY_SCHEMA = (
    "stream_id string, status string, symbol string, interval_code string, candle_limit int, started_at timestamp, "
    "last_updated timestamp"
)

_COMMAND_ORDER = ("issued_at", "command_id")
_MIN_COMMAND_ID = -(2**63)


def get_registered_ids(commands: DataFrame) -> DataFrame:
    """Return the IDs of all streams that were ever started."""
    return commands.where(col("command") == START).select("stream_id").distinct()


def filter_known_stream_requests(requests: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the pause, resume and stop requests that target a registered stream, regardless of its status."""
    follow_ups = requests.where(col("route").isin(*FOLLOW_UP_COMMANDS))
    return lookup_join(
        follow_ups, get_registered_ids(commands), ["stream_id"], "left_semi"
    ).select(*requests.columns)


def find_unknown_stream_connections(
    join_events: DataFrame, commands: DataFrame
) -> DataFrame:
    """Return connection attempts to streams that had not been started, with ``reason`` too_early or unknown."""
    starts = (
        commands.where(col("command") == START)
        .groupBy("stream_id")
        .agg(F.min("issued_at").alias("started_at"))
    )
    reason = when(isnull("started_at"), "unknown").when(
        col("happened_at") < col("started_at"), "too_early"
    )
    classified = lookup_join(join_events, starts, ["stream_id"], "left").select(
        *join_events.columns, reason.alias("reason")
    )
    return classified.where(isnotnull("reason"))


def registry(commands: DataFrame) -> DataFrame:
    """Return each started stream's status, initial config, start time and time of its last applied command.

    No sort is required: a stream's status comes from its first stop after the start, otherwise from its
    last pause or resume, otherwise from the start itself.
    """
    command = col("command")
    sort_key = struct(*_COMMAND_ORDER, "command")
    start_sort_key = when(command == START, sort_key)
    summaries = commands.groupBy("stream_id").agg(
        F.min(start_sort_key).alias("start"),
        min_by("config", start_sort_key).alias("config"),
        F.max(when(command.isin("pause", "resume"), sort_key)).alias("switch"),
    )
    started_streams = SkewAwareLookup(
        summaries.where(isnotnull("start")), ["stream_id"]
    )
    stops = started_streams.join(commands.where(command == STOP).drop("config")).where(
        sort_key > col("start")
    )
    first_stops = stops.groupBy("stream_id").agg(F.min(sort_key).alias("stop"))
    last_applied = coalesce("stop", greatest("start", "switch"))
    return started_streams.table.join(first_stops, "stream_id", "left").select(
        "stream_id",
        map_lookup(last_applied["command"], STATUS_BY_COMMAND).alias("status"),
        "config.*",
        col("start")["issued_at"].alias("started_at"),
        last_applied["issued_at"].alias("last_updated"),
    )


def registry_to_commands(streams: DataFrame) -> DataFrame:
    """Return two commands per stream that rebuild a :func:`registry` and sort before others with the same timestamp."""
    last_command = map_lookup(
        col("status"),
        {
            status: command
            for command, status in STATUS_BY_COMMAND.items()
            if command != START
        },
    )
    config = struct("symbol", "interval_code", "candle_limit")
    starts = streams.select(
        lit(_MIN_COMMAND_ID), "started_at", "stream_id", lit(START), config
    )
    follow_ups = streams.select(
        lit(_MIN_COMMAND_ID + 1), "last_updated", "stream_id", last_command, config
    )
    return starts.union(follow_ups).toDF(
        "command_id", "issued_at", "stream_id", "command", "config"
    )


def build_status_history(commands: DataFrame) -> DataFrame:
    """Return each stream's status history as numbered validity periods (SCD Type 2); the last is open-ended."""
    command = col("command")
    valid_commands = commands.select("stream_id", *_COMMAND_ORDER, command).where(
        command.isin(*STATUS_BY_COMMAND)
    )
    command_log = Timeline.of(valid_commands, ["stream_id"], _COMMAND_ORDER).running(
        started=preceding_max(command == START)
    )
    # Keep the first start and all non-start commands after it.
    applicable = command_log.where(
        col("started").eqNullSafe(True) != (command == START)
    )
    with_previous = applicable.with_columns(
        status=map_lookup(command, STATUS_BY_COMMAND)
    ).running(
        stopped=preceding_max(command == STOP), status_before=previous_value("status")
    )
    transitions = with_previous.where(
        ~col("stopped").eqNullSafe(True)
        & ~col("status").eqNullSafe(col("status_before"))
    )
    return transitions.running(
        period_no=position(), valid_to=next_value("issued_at")
    ).rows.select(
        "stream_id",
        "period_no",
        "status",
        col("issued_at").alias("valid_from"),
        "valid_to",
        seconds_between("issued_at", "valid_to").alias("seconds"),
    )


def active_periods(commands: DataFrame) -> PeriodIndex:
    """Index each stream's active periods by topic. A command takes effect before a record with the same timestamp."""
    active_history = build_status_history(commands).where(col("status") == ACTIVE)
    return PeriodIndex(
        active_history.select(
            col("stream_id").alias("topic"), "valid_from", "valid_to"
        ),
        "topic",
    )


def status_periods(commands: DataFrame) -> PeriodIndex:
    """Index each stream's ``status`` since its start by topic, for point-in-time lookups."""
    history = build_status_history(commands).withColumnRenamed("stream_id", "topic")
    return PeriodIndex(
        history.select("topic", "status", "valid_from", "valid_to"), "topic"
    )


def filter_active_records(records: DataFrame, commands: DataFrame) -> DataFrame:
    """Return the records that were appended while their stream was active."""
    return active_periods(commands).match(records, "appended_at")


def compute_staleness(
    commands: DataFrame, records: DataFrame, max_idle_intervals: int = 2
) -> DataFrame:
    """Return each active stream's idle time and stale flag, as of the latest record across all topics."""
    last_records = checkpoint(
        records.groupBy(col("topic").alias("stream_id")).agg(
            F.max("appended_at").alias("last_record_at")
        )
    )
    as_of_micros = last_records.agg(F.max(unix_micros("last_record_at"))).first()[0]
    idle_micros = lit(as_of_micros).cast("long") - unix_micros("last_record_at")
    max_idle_micros = max_idle_intervals * coalesce(
        nominal_duration(col("interval_code")), lit(MINUTE)
    )
    active_streams = registry(commands).where(col("status") == ACTIVE)
    return active_streams.join(last_records, "stream_id", "left").select(
        "stream_id",
        "last_record_at",
        (idle_micros / SECOND).alias("silent_seconds"),
        coalesce(idle_micros > max_idle_micros, lit(True)).alias("stale"),
    )
