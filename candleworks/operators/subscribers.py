"""Subscriber sessions and stream membership, derived from connection events.

Events apply in ``(happened_at, event_id)`` order. A join adds the subscriber and any other kind, such as a
disconnect or a failed send, removes them. Adding an existing member or removing a non-member is a no-op.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, min_by, struct

from candleworks.functions.times import seconds_between
from candleworks.operators.periods import PeriodIndex
from candleworks.operators.revisions import get_latest_per_key
from candleworks.operators.skew import lookup_join
from candleworks.operators.timeline import (
    Timeline,
    next_value,
    preceding_max,
    previous_value,
    total,
)
from candleworks.storage import checkpoint

JOIN = "join"
SUBSCRIBER_KEY = ("stream_id", "subscriber_id")
EVENT_ORDER = ("happened_at", "event_id")


def sessions(events: DataFrame) -> DataFrame:
    """Return one row per subscriber session, with its start and end events. Open sessions have a null end."""
    end_event = col("ending")
    with_end_event = _membership_changes(events).running(
        ending=next_value(struct(*EVENT_ORDER, "kind"))
    )
    return with_end_event.rows.where(_is_join()).select(
        col("event_id").alias("join_event_id"),
        *SUBSCRIBER_KEY,
        col("happened_at").alias("joined_at"),
        end_event["happened_at"].alias("ended_at"),
        end_event["kind"].alias("end_kind"),
        seconds_between("happened_at", end_event["happened_at"]).alias("seconds"),
        end_event["event_id"].alias("end_event_id"),
    )


def members(events: DataFrame) -> DataFrame:
    """Return the subscribers still connected after all events, with their session start times."""
    open_sessions = sessions(events).where(isnull("ended_at"))
    return open_sessions.select(*SUBSCRIBER_KEY, col("joined_at").alias("member_since"))


def fan_out(records: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per record and current subscriber of its topic."""
    connected = get_latest_per_key(events, SUBSCRIBER_KEY, EVENT_ORDER).where(
        _is_join()
    )
    return lookup_join(
        records,
        connected.select(col("stream_id").alias("topic"), "subscriber_id"),
        ["topic"],
    )


def connected_periods(events: DataFrame) -> PeriodIndex:
    """Index each subscriber's connection periods by topic."""
    return session_periods(sessions(events))


def session_periods(sessions_df: DataFrame) -> PeriodIndex:
    """Index the output of :func:`sessions` by topic. Matched rows gain ``subscriber_id`` and ``join_event_id``."""
    periods = sessions_df.select(
        "stream_id", "subscriber_id", "join_event_id", "joined_at", "ended_at"
    )
    return PeriodIndex(
        periods.toDF(
            "topic", "subscriber_id", "join_event_id", "valid_from", "valid_to"
        ),
        "topic",
    )


def summarize_subscriber_counts(events: DataFrame) -> DataFrame:
    """Return each stream's distinct, peak and final subscriber counts, measured after all events of each timestamp."""
    is_first_join = _is_join() & ~col("ever_joined").eqNullSafe(True)
    deltas = (
        _with_subscriber_deltas(events)
        .running(ever_joined=preceding_max(_is_join()))
        .rows
    )
    net_deltas = deltas.groupBy("stream_id", "happened_at").agg(
        F.sum("step").alias("step"), count_if(is_first_join).alias("newcomers")
    )
    running_counts = Timeline.of(
        checkpoint(net_deltas), ["stream_id"], ["happened_at"]
    ).running(audience=total("step"))
    stream_stats = running_counts.rows.groupBy("stream_id").agg(
        F.sum("newcomers").alias("subscribers"),
        F.max("audience").alias("peak"),
        min_by("happened_at", struct(-col("audience"), "happened_at")).alias("peak_at"),
        F.sum("step").alias("final_audience"),
    )
    return stream_stats.where(col("subscribers") > 0)


def _with_subscriber_deltas(events: DataFrame) -> Timeline:
    """Deduplicate events and add ``step``, the change (1, 0 or -1) in the stream's subscriber count."""
    is_member = _is_join().cast("int")
    timeline = Timeline.of(
        checkpoint(events.distinct()), SUBSCRIBER_KEY, EVENT_ORDER
    ).running(was_member=previous_value(is_member))
    return timeline.with_columns(step=is_member - coalesce("was_member", lit(0)))


def _membership_changes(events: DataFrame) -> Timeline:
    return _with_subscriber_deltas(events).where(col("step") != 0)


def _is_join() -> Column:
    return col("kind") == JOIN
