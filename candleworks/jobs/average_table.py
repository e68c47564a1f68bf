"""Incrementally update stored averages for new, late and corrected candles without rescanning entire series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    try_divide,
    when,
)

from candleworks.functions.intervals import storage_partition, time_block_index
from candleworks.operators.averages import (
    DEFAULT_WINDOW_SIZE,
    full_window_mean,
    validate_window_size,
)
from candleworks.operators.revisions import get_latest_per_key
from candleworks.operators.skew import lookup_join
from candleworks.operators.timeline import Timeline
from candleworks.schemas import SERIES_KEY
from candleworks.sources.outputs import UpsertTable
from candleworks.storage import checkpoint, run_concurrently


class AverageTable:
    """Stores each candle's current close price and moving average, plus a summary of each block of candles.

    The summaries identify the few blocks a batch can affect and roll up to each series' overall mean. A changed
    block's summary is fully recomputed, so floating-point error does not accumulate. ``window_size`` and
    ``block_candles`` must stay fixed for a given path. The last key must hold the interval code or end with it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_size: int = DEFAULT_WINDOW_SIZE,
        keys: Sequence[str] = SERIES_KEY,
        revision_type: str = "bigint",
        block_candles: int = 512,
    ):
        validate_window_size(window_size)
        self.spark = spark
        self.window_size = window_size
        self.keys = list(keys)
        self._candle_key = [*keys, "open_time"]
        self._block_key = [*keys, "block"]
        self._block = time_block_index("open_time", keys[-1], block_candles).alias(
            "block"
        )
        self._revision_type = revision_type
        key_schema = ", ".join(f"{key} string" for key in keys)
        self._candles = UpsertTable(
            spark,
            f"{path}/candles",
            f"{key_schema}, open_time timestamp, revision {revision_type}, close_price double, "
            "moving_average double, change_kind string, old_average double",
            self._candle_key,
            partition=storage_partition("open_time", keys[-1]),
        )
        self._blocks = UpsertTable(
            spark,
            f"{path}/blocks",
            f"{key_schema}, block bigint, candles bigint, priced bigint, summed double, span array<timestamp>",
            self._block_key,
        )

    def merge(self, revisions: DataFrame, token: str) -> DataFrame:
        """Merge a batch of revisions and return the candles whose window contains a new or updated candle.

        The returned rows include ``change_kind`` (insert or update) and ``old_average``. A failed merge must be
        retried with the same ``token`` before the next merge.
        """
        series = Timeline.of_candles(
            self._with_stored_neighbours(revisions, token), self.keys
        )
        is_changed = ~col("revision").eqNullSafe(col("old_revision"))

        def build_window_columns(window: WindowSpec) -> dict[str, Column]:
            return {
                "moving_average": full_window_mean(
                    "close_price", window, self.window_size
                ),
                "affected": F.max(is_changed).over(
                    window.rowsBetween(1 - self.window_size, 0)
                ),
            }

        if self.window_size == 1:
            averaged = series.with_columns(
                moving_average=col("close_price"), affected=is_changed
            )
        else:
            averaged = series.trailing(self.window_size - 1, build_window_columns)
        change_kind = when(isnull("old_revision"), "insert").otherwise("update")
        changes = averaged.rows.where("affected").withColumn("change_kind", change_kind)
        summaries = series.rows.groupBy(*self.keys, self._block).agg(
            count("*").alias("candles"),
            count("close_price").alias("priced"),
            F.sum("close_price").alias("summed"),
            array(F.min("open_time"), F.max("open_time")).alias("span"),
            F.max(is_changed).alias("affected"),
        )
        upserted, _ = run_concurrently(
            self.spark,
            lambda: self._candles.upsert(changes, token),
            lambda: self._blocks.upsert(summaries.where("affected"), token),
        )
        return upserted

    def moving_averages(self) -> DataFrame:
        return self._candles.read().select(
            *self._candle_key, "close_price", "moving_average"
        )

    def plain_averages(self, changed_by: str | None = None) -> DataFrame:
        """Return the candle count, non-null close price count and mean close price for each series.

        If ``changed_by`` is a merge token, aggregate only the series changed by that merge.
        """
        blocks = self._blocks.read()
        if changed_by is not None and not self._blocks.is_new(changed_by):
            blocks = self._of_series(blocks, self._blocks.written_by(changed_by))
        return blocks.groupBy(*self.keys).agg(
            F.sum("candles").alias("candles"),
            F.sum("priced").alias("priced"),
            try_divide(F.sum("summed"), F.sum("priced")).alias("average"),
        )

    def _of_series(self, blocks: DataFrame, series: DataFrame) -> DataFrame:
        return lookup_join(
            blocks, series.select(*self.keys).distinct(), self.keys, "left_semi"
        )

    def _with_stored_neighbours(self, revisions: DataFrame, token: str) -> DataFrame:
        """Merge incoming candles with neighbouring stored candles, retaining the previous revision and average."""
        valid = revisions.where(isnotnull("open_time")).select(
            *self._candle_key, "revision", "close_price"
        )
        incoming = get_latest_per_key(
            valid, self._candle_key, ["revision"]
        ).withColumns(
            {
                "old_revision": lit(None).cast(self._revision_type),
                "old_average": lit(None).cast("double"),
            }
        )
        if self._candles.is_new(token):
            return incoming
        incoming = checkpoint(incoming)
        blocks = checkpoint(self._blocks_in_reach(incoming, token))
        block_bounds = blocks.select(
            *self._block_key, explode("span").alias("open_time")
        )
        candidates = self._candles.read_around(
            block_bounds, token, spanning=self._block_key
        ).select("*", self._block)
        neighbours = lookup_join(
            candidates, blocks.select(*self._block_key), self._block_key, "left_semi"
        )
        stored = neighbours.withColumns(
            {"old_revision": col("revision"), "old_average": col("moving_average")}
        )
        return (
            incoming.union(stored.select(*incoming.columns))
            .groupBy(*self._candle_key)
            .agg(
                F.max("revision").alias("revision"),
                max_by("close_price", "revision").alias("close_price"),
                F.max("old_revision").alias("old_revision"),
                F.max("old_average").alias("old_average"),
            )
        )

    def _blocks_in_reach(self, incoming: DataFrame, token: str) -> DataFrame:
        """Return the blocks with incoming candles, plus any block with a candle less than one window from them."""
        incoming_blocks = incoming.select(
            *self.keys, self._block, lit(True).alias("touched")
        ).distinct()
        stored_blocks = self._of_series(self._blocks.read(token), incoming)
        blocks = stored_blocks.join(incoming_blocks, self._block_key, "full").fillna(
            {"candles": 0}
        )
        is_required = col("touched")
        for side, order in (("after", asc("block")), ("before", desc("block"))):
            window = Window.partitionBy(*self.keys).orderBy(order)
            running_count = col(side)
            candle_gap = (
                running_count
                - col("candles")
                - F.max(when(col("touched"), running_count)).over(window)
            )
            blocks = blocks.withColumn(side, F.sum("candles").over(window))
            blocks = blocks.withColumn(
                f"near_{side}", candle_gap < self.window_size - 1
            )
            is_required |= col(f"near_{side}")
        return blocks.where(is_required)
