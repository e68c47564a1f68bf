"""Streaming jobs that consume control API requests and connection events.

Rate limiting and sessionization are both order-dependent, and a micro-batch can be heavily skewed toward one
client. A per-key stateful function would send all of that client's rows to one task, so each micro-batch is instead
unioned with a small set of state rows and passed to the batch operator.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from candleworks.functions.times import MINUTE, SECOND, floor_time
from candleworks.operators import throttle
from candleworks.operators.subscribers import SUBSCRIBER_KEY
from candleworks.operators.throttle import RateLimit
from candleworks.streaming.job import StreamJob
from candleworks.streaming.order import HighWaterMark, ConnectionTracker

_REQUEST_SCHEMA = "request_id bigint, client_id string, requested_at timestamp"
_DECISION_SCHEMA = f"{_REQUEST_SCHEMA}, in_window int, admitted boolean"


@dataclass
class RateLimitJob(StreamJob):
    """Writes one rate limit decision per keyed request, in ``(requested_at, request_id)`` order.

    The state holds the admitted requests that have not yet expired. Replaying them always admits them again, so
    they consume exactly the same quota as before.
    """

    name = "live-rate-limit"

    rate: RateLimit = RateLimit()

    def __post_init__(self):
        self.decisions = self.batch_folder("decisions", _DECISION_SCHEMA)
        self._unexpired = self.batch_folder("state", _REQUEST_SCHEMA)
        self._bookmark = HighWaterMark(self, "api_requests")

    def writer(self, requests: DataFrame) -> DataStreamWriter:
        return self.each_batch(requests, self._decide)

    def by_minute(self) -> DataFrame:
        """Count admitted and rejected requests per client and UTC minute."""
        return (
            self.decisions.read()
            .groupBy(
                "client_id", floor_time("requested_at", MINUTE).alias("minute_start")
            )
            .agg(
                count_if("admitted").alias("admitted"),
                count_if(~col("admitted")).alias("rejected"),
            )
        )

    def set_aside(self) -> DataFrame:
        """Return the requests quarantined as duplicate or out of order."""
        return self._bookmark.set_aside.read()

    def _decide(self, requests: DataFrame, token: str) -> None:
        state = self._unexpired.latest(token)
        incoming = self._bookmark.advance(requests, token).select(*state.columns)
        decisions = throttle.decide(state.unionByName(incoming), self.rate).join(
            state, "request_id", "left_anti"
        )
        written = self.decisions.read([self.decisions.append(decisions, token)])
        admitted = state.unionByName(written.where("admitted").select(*state.columns))
        request_micros = unix_micros("requested_at")
        latest_micros = admitted.agg(F.max(request_micros)).first()[0] or 0
        self._unexpired.append(
            admitted.where(request_micros > latest_micros - self.rate.seconds * SECOND),
            token,
        )


@dataclass
class SubscriberSessionJob(StreamJob):
    """Maintains a sessions table by applying events in ``(happened_at, event_id)`` order."""

    name = "subscriber-sessions"

    def __post_init__(self):
        self._connections = ConnectionTracker(self)
        self.sessions = self.keyed_table(
            "sessions",
            "join_event_id bigint, stream_id string, subscriber_id string, joined_at timestamp, "
            "ended_at timestamp, end_kind string, seconds double, end_event_id bigint",
            [*SUBSCRIBER_KEY, "join_event_id"],
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return self.each_batch(events, self._update)

    def set_aside(self) -> DataFrame:
        """Return the events quarantined as duplicate or out of order."""
        return self._connections.bookmark.set_aside.read()

    def _update(self, events: DataFrame, token: str) -> None:
        self.sessions.upsert(
            self._connections.advance(events, token).where("changed"), token
        )
