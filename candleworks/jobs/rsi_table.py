"""A persisted relative strength index (RSI) per topic, updated incrementally from the last candle before each load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    least,
    max_by,
    when,
)

from candleworks.functions.intervals import storage_partition
from candleworks.operators.indicators import (
    DEFAULT_PERIOD,
    RSI_STATE_SCHEMA,
    compute_incremental_rsi,
)
from candleworks.operators.revisions import get_latest_per_key
from candleworks.operators.skew import SkewAwareLookup
from candleworks.operators.timeline import Timeline, latest, previous_value
from candleworks.sources.outputs import UpsertTable
from candleworks.storage import checkpoint, run_concurrently

_KEY_COLUMNS = ("topic", "open_time")


class RsiTable:
    """Stores each candle with its RSI value and state. ``period`` must not change for an existing table path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: int = DEFAULT_PERIOD,
        revision_type: str = "bigint",
    ):
        self.spark, self.period = spark, period
        self._candles = UpsertTable(
            spark,
            f"{path}/candles",
            f"topic string, open_time timestamp, revision {revision_type}, close_price double, rsi double, "
            f"rsi_state {RSI_STATE_SCHEMA}, time_before timestamp, affected boolean",
            _KEY_COLUMNS,
            partition=storage_partition("open_time", "topic"),
        )
        self._ends = UpsertTable(
            spark, f"{path}/ends", "topic string, last_time timestamp", ["topic"]
        )

    def merge(self, revisions_df: DataFrame, token: str) -> DataFrame:
        """Upsert candle revisions and return the RSI from each topic's first new or changed close price onward.

        Every revision must have a close price. A failed merge must be retried with the same ``token`` before the
        next merge runs.
        """
        incoming_df = revisions_df.select(*_KEY_COLUMNS, "revision", "close_price")
        if not self._candles.is_new(token):
            incoming_df = checkpoint(
                get_latest_per_key(incoming_df, _KEY_COLUMNS, ["revision"])
            )
        merged_df = (
            incoming_df.unionByName(
                self._stored_tails(incoming_df, token), allowMissingColumns=True
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(
                F.max("revision").alias("revision"),
                max_by("close_price", "revision").alias("close_price"),
                F.max("old_close").alias("old_close"),
                F.max("rsi_state").alias("rsi_state"),
            )
        )
        timeline = Timeline.of_candles(merged_df, ["topic"])
        is_changed = when(~col("close_price").eqNullSafe(col("old_close")), True)
        flagged_timeline = timeline.running(
            time_before=previous_value("open_time"), affected=latest(is_changed)
        )
        rsi_df = compute_incremental_rsi(
            flagged_timeline.with_columns(kept=isnotnull("rsi_state")), self.period
        ).where("not kept")
        end_times_df = timeline.rows.groupBy("topic").agg(
            F.max("open_time").alias("last_time")
        )
        upserted_df, _ = run_concurrently(
            self.spark,
            lambda: self._candles.upsert(rsi_df, token),
            lambda: self._ends.upsert(end_times_df, token),
        )
        return upserted_df.where("affected").select(*_KEY_COLUMNS, "close_price", "rsi")

    def read(self) -> DataFrame:
        return self._candles.read().select(*_KEY_COLUMNS, "close_price", "rsi")

    def _stored_tails(self, incoming_df: DataFrame, token: str) -> DataFrame:
        """Read each topic's stored candles from its earliest incoming candle onward.

        The preceding candle is also included, with its RSI state, to seed the recomputation.
        """
        if self._candles.is_new(token):
            tails_df = self._candles.read(token).withColumn("since", col("open_time"))
        else:
            earliest_df = incoming_df.groupBy("topic").agg(
                F.min("open_time").alias("since")
            )
            bounds_df = earliest_df.join(self._ends.read(token), "topic")
            recent_df = self._from(
                bounds_df.withColumn("start", least("since", "last_time")), token
            )
            # Each candle stores the previous open time, so a second small read replaces a search for its predecessor.
            prev_time = when(col("open_time") >= col("since"), col("time_before"))
            ranges_df = recent_df.groupBy(*bounds_df.columns).agg(
                F.min(coalesce(prev_time, "open_time")).alias("start")
            )
            tails_df = self._from(ranges_df, token)
        seed_state = when(col("open_time") < col("since"), col("rsi_state")).alias(
            "rsi_state"
        )
        return tails_df.select(
            *_KEY_COLUMNS,
            "revision",
            "close_price",
            col("close_price").alias("old_close"),
            seed_state,
        )

    def _from(self, ranges_df: DataFrame, token: str) -> DataFrame:
        """Read the stored candles between each topic's ``start`` and ``last_time``."""
        topic_lookup = SkewAwareLookup(ranges_df, ["topic"])
        bounds_df = topic_lookup.table.select(
            "topic", explode(array("start", "last_time")).alias("open_time")
        )
        stored_df = self._candles.read_around(
            bounds_df, before=token, spanning=["topic"]
        )
        return topic_lookup.join(stored_df).where(col("open_time") >= col("start"))
