"""State persisted between micro-batches for order-dependent inputs: high-water marks and open sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, isnull, lit, unix_micros

from candleworks.operators import subscribers
from candleworks.operators.subscribers import JOIN, SUBSCRIBER_KEY
from candleworks.schemas import SUBSCRIBER_EVENTS_SCHEMA, TABLE_SCHEMAS
from candleworks.sources.tables import ARRIVAL_ORDER
from candleworks.storage import checkpoint, run_concurrently
from candleworks.streaming.job import StreamJob


class HighWaterMark:
    """Tracks the timestamp and ID of the last row of ``table`` that a job has processed.

    Earlier results are never revised, so duplicate or out-of-order rows at or below the high-water mark are
    quarantined in ``set_aside`` instead of being processed.
    """

    def __init__(self, job: StreamJob, table: str):
        self._spark = job.spark
        time_col, id_col = ARRIVAL_ORDER[table]
        self._place = array(unix_micros(time_col), id_col)
        self._places = job.batch_folder(f"bookmarks/{table}", "place array<bigint>")
        self.set_aside = job.batch_folder(
            f"set_aside/{table}", f"{TABLE_SCHEMAS[table]}, reason string"
        )

    def advance(self, batch: DataFrame, token: str) -> DataFrame:
        """Return the rows above the high-water mark, quarantine the rest and advance the mark to the latest row."""
        stored = self._places.latest(token)
        prev_mark = stored.agg(F.max("place")).first()[0]
        is_stale = (self._place <= lit(prev_mark).cast("array<bigint>")).eqNullSafe(
            True
        )
        stale = batch.where(is_stale).withColumn(
            "reason", lit("repeated_or_out_of_order")
        )
        new_mark = stored.union(batch.select(self._place)).agg(
            F.max("place").alias("place")
        )
        run_concurrently(
            self._spark,
            lambda: self.set_aside.append(stale, token),
            lambda: self._places.append(new_mark, token),
        )
        return batch.where(~is_stale)


class ConnectionTracker:
    """Sessionizes subscriber events incrementally. Only the join events of open sessions are kept as state."""

    def __init__(self, job: StreamJob):
        self.bookmark = HighWaterMark(job, "subscriber_events")
        self._open = job.batch_folder("connections", SUBSCRIBER_EVENTS_SCHEMA)

    def advance(self, events: DataFrame, token: str) -> DataFrame:
        """Return previously open and new sessions, flagging those opened or closed by ``events`` as ``changed``."""
        state = self._open.latest(token)
        sessions = subscribers.sessions(
            state.unionByName(self.bookmark.advance(events, token))
        )
        previously_open = state.select(
            col("event_id").alias("join_event_id"), lit(True).alias("carried")
        )
        is_changed = isnull("carried") | isnotnull("ended_at")
        sessions = checkpoint(
            sessions.join(previously_open, "join_event_id", "left").withColumn(
                "changed", is_changed
            )
        )
        still_open = sessions.where(isnull("ended_at")).select(
            "join_event_id", "joined_at", *SUBSCRIBER_KEY, lit(JOIN)
        )
        self._open.append(still_open.toDF(*state.columns), token)
        return sessions.drop("carried")
