"""Exchange sources that fetch subscription responses live over HTTP or replay previously ingested ones."""

import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, row_number, timestamp_micros

from candleworks.operators.feed import RETRY_SECONDS
from candleworks.operators.revisions import get_latest_per_key
from candleworks.schemas import SERIES_KEY
from candleworks.storage import checkpoint

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The exchange's candle endpoint, to be appended to its base URL.
CANDLE_ENDPOINT = "/klines?symbol={symbol}&interval={interval}&limit={limit}"

# Takes a URL and a timeout in seconds; returns (status, body), or (None, None) if there is no response.
Transport = Callable[[str, float], tuple[int | None, str | None]]


class Exchange(Protocol):
    def answers(self, subscriptions: DataFrame) -> DataFrame:
        """Given one subscription per series, add ``poll_id, polled_at, http_status, body`` (null if unavailable)."""


@dataclass(frozen=True)
class ReplayExchange:
    """Replays the latest ingested response for each series."""

    responses: DataFrame

    def answers(self, subscriptions: DataFrame) -> DataFrame:
        return subscriptions.join(
            get_latest_per_key(self.responses, SERIES_KEY, ["poll_id"]),
            list(SERIES_KEY),
            "left",
        )


def fetch_url(url: str, timeout_seconds: float) -> tuple[int | None, str | None]:
    """Fetch a URL and return its status and body. This is the default transport and also supports ``file:`` URLs."""
    try:
        try:
            response = urlopen(url, timeout=timeout_seconds)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status or 200, response.read().decode("utf-8", "replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class Endpoint:
    """Per-task HTTP client for ``url_template``, limited to ``connections`` concurrent connections.

    Timeouts, throttling and server errors are retried after a delay. A request that exhausts its retries is
    recorded as a failed response, so it never aborts polling for the other series.
    """

    url_template: str
    attempts: int = 3
    pause_seconds: float = RETRY_SECONDS
    timeout_seconds: float = 10.0
    connections: int = 4
    transport: Transport = fetch_url

    def poll(
        self, symbol: str, interval_code: str, limit: int
    ) -> tuple[int, int | None, str | None]:
        """Poll one series and return the last attempt's timestamp (epoch microseconds), status and body."""
        url = self.url_template.format(
            symbol=quote(symbol, safe=""), interval=interval_code, limit=limit
        )
        status, body = self.transport(url, self.timeout_seconds)
        for _ in range(self.attempts - 1):
            if status is not None and status != 429 and status < 500:
                break
            time.sleep(self.pause_seconds)
            status, body = self.transport(url, self.timeout_seconds)
        return time.time_ns() // 1000, status, body

    def poll_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        response_fields = {
            "polled_at": pa.int64(),
            "http_status": pa.int32(),
            "body": pa.string(),
        }
        chunk_size = 16 * self.connections
        with ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    chunk = batch.slice(start, chunk_size)
                    args = [
                        chunk[name].to_pylist()
                        for name in (*SERIES_KEY, "candle_limit")
                    ]
                    for (name, data_type), values in zip(
                        response_fields.items(), zip(*pool.map(self.poll, *args))
                    ):
                        chunk = chunk.append_column(name, pa.array(values, data_type))
                    yield chunk


@dataclass(frozen=True)
class HttpExchange:
    """Polls an endpoint from at most ``tasks`` concurrent tasks to limit the load on the exchange."""

    endpoint: Endpoint
    tasks: int = 8

    def answers(self, subscriptions: DataFrame) -> DataFrame:
        bucket = pmod(F.hash(*SERIES_KEY), lit(self.tasks))
        offset = (
            row_number()
            .over(Window.partitionBy(bucket).orderBy(*SERIES_KEY))
            .cast("long")
            * self.tasks
            + bucket
        )
        # Base ids on the current time so they increase across polls without a persisted counter.
        requests_df = subscriptions.withColumn("poll_id", offset + time.time_ns())
        schema = f"{requests_df.schema.toNullable().toDDL()}, polled_at bigint, http_status int, body string"
        # Polling is non-deterministic, so materialize the responses before any downstream read.
        responses_df = checkpoint(
            requests_df.repartition(self.tasks, *SERIES_KEY).mapInArrow(
                self.endpoint.poll_all, schema
            )
        )
        return responses_df.withColumn("polled_at", timestamp_micros("polled_at"))
