"""Deduplication and change detection for candle revisions.

Polls overlap, so a candle first arrives incomplete and is then repeated and occasionally corrected. These rows are
revisions rather than exact duplicates: the highest ``revision`` is authoritative, regardless of arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from candleworks.functions.intervals import closing_deadline
from candleworks.operators.timeline import Timeline, preceding_max, previous_value
from candleworks.schemas import CANDLE_KEY, CANDLE_VALUE_FIELDS, SERIES_KEY


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_cols``, which must define a total order.

    Uses an aggregate instead of a window so that partial aggregation reduces hot keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_cols) == 1:
        # Separate scalar buffers keep this a hash aggregate and allow column pruning.
        return df.groupBy(*keys).agg(
            *(max_by(name, order_cols[0]).alias(name) for name in value_cols)
        )
    latest_row = max_by(struct(*value_cols), struct(*order_cols))
    return df.groupBy(*keys).agg(latest_row.alias("kept")).select(*keys, "kept.*")


def earliest(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order_cols``, which must define a total order."""
    earliest_row = min_by(
        struct(*(name for name in df.columns if name not in keys)), struct(*order_cols)
    )
    return df.groupBy(*keys).agg(earliest_row.alias("kept")).select(*keys, "kept.*")


def get_current_candles(revisions: DataFrame) -> DataFrame:
    """Return each candle's highest revision, including its null values. Rows without an open time are dropped."""
    keyed_revisions = revisions.where(isnotnull("open_time")).select(
        *CANDLE_KEY, *CANDLE_VALUE_FIELDS, "revision"
    )
    return get_latest_per_key(keyed_revisions, CANDLE_KEY, ["revision"])


def revision_deadline(wait: int = 2) -> Column:
    """Return the timestamp from which a live job treats a revision as late; null if the row is not a known candle."""
    return closing_deadline("open_time", col("interval_code"), wait)


def detect_candle_changes(revisions: DataFrame) -> DataFrame:
    """Return the revisions that inserted or updated a candle on arrival, with ``change_kind`` new or changed.

    Each row is compared with the highest revision that arrived before it. If that revision is higher than
    its own, the row is stale and is ignored.
    """
    fields = struct(*CANDLE_VALUE_FIELDS)
    prior_latest = col("best")
    arrivals = Timeline.of(
        revisions.where(isnotnull("open_time")), CANDLE_KEY, ["received_at", "revision"]
    )
    with_prior_latest = arrivals.running(
        best=preceding_max(struct("revision", fields.alias("fields")))
    ).rows
    change_kind = when(prior_latest.isNull(), "new").when(
        (col("revision") > prior_latest["revision"])
        & (fields != prior_latest["fields"]),
        "changed",
    )
    return (
        with_prior_latest.withColumn("change_kind", change_kind)
        .where(isnotnull("change_kind"))
        .drop("best")
    )


def summarize_revisions(revisions: DataFrame) -> DataFrame:
    """Count received revisions, candles whose values changed and out-of-order arrivals per series."""
    # Negate the arrival time so that a running maximum finds the earliest arrival among higher revisions.
    negated_arrival = -unix_micros("received_at")
    fields = struct(*CANDLE_VALUE_FIELDS)
    newest_first = Timeline.of(revisions, CANDLE_KEY, ["revision"]).reversed()
    with_newer = newest_first.running(
        earliness_of_newer=preceding_max(negated_arrival),
        newer_fields=previous_value(fields),
    )
    candle_stats = with_newer.rows.groupBy(*CANDLE_KEY).agg(
        count("*").alias("copies"),
        bool_or(fields != col("newer_fields")).alias("changed"),
        count_if(col("earliness_of_newer") > negated_arrival).alias("overtaken"),
    )
    has_key = isnotnull("open_time")
    return candle_stats.groupBy(*SERIES_KEY).agg(
        F.sum("copies").alias("copies"),
        F.sum(when(has_key, 0).otherwise(col("copies"))).alias("unkeyed"),
        count_if(has_key).alias("candles"),
        count_if(has_key & col("changed")).alias("changed"),
        F.sum(when(has_key, col("overtaken")).otherwise(0)).alias("overtaken"),
        F.max(when(has_key, col("copies")).otherwise(0)).alias("most_copies"),
    )
