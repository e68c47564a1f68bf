"""Skew-aware window computations that spread each hot key over several tasks.

``Window.partitionBy(key).orderBy(...)`` sorts all rows of a key in a single task. A :class:`Timeline` first detects
the keys that are too large for that and range-partitions each into equal-sized blocks by quantile. It evaluates
the window within each block and carries over only what the next block needs: one summary row for running values,
or the last few rows for sliding windows. Results are the same as with one window per key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from candleworks.functions.times import UTC_JSON_OPTIONS
from candleworks.operators.skew import sample_for_splits, estimate_split_size
from candleworks.schemas import SERIES_KEY
from candleworks.storage import checkpoint

BLOCK_COL = "_block"
_BLOCK_ID_COL = "_block_id"
_OVERLAP_COL = "_borrowed"


@dataclass(frozen=True)
class Fold:
    """A running window computation, decomposed so that it can be evaluated block by block."""

    # Computes each row's local value from the rows of its own block.
    within: Callable[[WindowSpec], Column]
    # Builds the aggregate that summarizes one block of the given timeline.
    summary: Callable[["Timeline"], Column]
    # Computes a block's carry value from the summaries of the key's other blocks.
    across: Callable[[Column, WindowSpec], Column]
    # Combines a row's local value and its block's carry value into the final result.
    merge: Callable[[Column, Column], Column]


def position() -> Fold:
    """Build a fold for the 1-based row number within each key."""
    return Fold(
        lambda window: row_number().over(window).cast("long"),
        lambda _: count("*"),
        lambda counts, window: F.sum(counts).over(_preceding_frame(window)),
        _null_safe_add,
    )


def total(value: Column | str) -> Fold:
    """Build a fold for the cumulative sum, including the current row."""
    return Fold(
        lambda window: F.sum(value).over(_cumulative_frame(window)),
        lambda _: F.sum(value),
        lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        _null_safe_add,
    )


def preceding_max(value: Column | str) -> Fold:
    """Build a fold for the running maximum, excluding the current row."""
    return Fold(
        lambda window: F.max(value).over(_preceding_frame(window)),
        lambda _: F.max(value),
        lambda maxima, window: F.max(maxima).over(_preceding_frame(window)),
        greatest,
    )


def latest(value: Column | str) -> Fold:
    """Build a fold for the last non-null value up to and including the current row (forward fill)."""
    return Fold(
        lambda window: last(value, ignorenulls=True).over(_cumulative_frame(window)),
        lambda timeline: timeline.last_value(value),
        lambda last_values, window: last(last_values, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        coalesce,
    )


def previous_value(value: Column | str) -> Fold:
    """Build a fold for the last non-null value before the current row."""
    return replace(
        latest(value),
        within=lambda window: last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def next_value(value: Column | str) -> Fold:
    """Build a fold for the next row's value (lead). ``value`` must never be null."""
    return Fold(
        lambda window: lead(value).over(window),
        lambda timeline: timeline.reversed().last_value(value),
        lambda first_values, window: lead(first_values).over(window),
        coalesce,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows that are totally ordered within each key, with a block number that is non-decreasing in that order."""

    blocked: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    # True for rows whose key spans several blocks; None if there are no such keys.
    is_hot: Column | None = None
    descending: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "Timeline":
        """Build a timeline. ``df`` is read more than once, so checkpoint it first if it is expensive to compute."""
        block_size = estimate_split_size(df, keys)
        if block_size is None:
            return cls(df.withColumn(BLOCK_COL, lit(0)), tuple(keys), tuple(order_cols))
        is_hot, block = _assign_quantile_blocks(df, keys, order_cols, block_size)
        return cls(
            df.withColumn(BLOCK_COL, when(is_hot, block).otherwise(0)),
            tuple(keys),
            tuple(order_cols),
            is_hot,
        )

    @classmethod
    def of_candles(
        cls, candles: DataFrame, keys: Sequence[str] = SERIES_KEY
    ) -> "Timeline":
        """Build a timeline ordered by open time. Candles are checkpointed so that revisions are resolved only once."""
        return cls.of(checkpoint(candles), keys, ["open_time"])

    @property
    def rows(self) -> DataFrame:
        return self.blocked.drop(BLOCK_COL)

    def reversed(self) -> "Timeline":
        return replace(self, descending=not self.descending)

    def where(self, condition: Column | str) -> "Timeline":
        return replace(self, blocked=self.blocked.where(condition))

    def with_columns(self, **columns: Column) -> "Timeline":
        return replace(self, blocked=self.blocked.withColumns(columns))

    def last_value(self, value: Column | str) -> Column:
        """Return an aggregate that selects the last non-null value in this timeline's sort direction."""
        agg_func = min_by if self.descending else max_by
        sort_key = struct(*self.order) if len(self.order) > 1 else col(self.order[0])
        return agg_func(value, when(isnotnull(value), sort_key))

    def running(self, **folds: Fold) -> "Timeline":
        """Add one column per fold."""
        local_values = {
            name: fold.within(self._window_in_block()) for name, fold in folds.items()
        }
        if self.is_hot is None:
            return self.with_columns(**local_values)
        carry_cols = {name: f"_carry_{name}" for name in folds}
        summaries = self._hot_blocks(
            *(
                fold.summary(self).alias(carry_cols[name])
                for name, fold in folds.items()
            )
        )
        carry_values = summaries.withColumns(
            {
                carry_cols[name]: fold.across(
                    col(carry_cols[name]), self._window_over_blocks()
                )
                for name, fold in folds.items()
            }
        )
        merged = {
            name: fold.merge(col(name), col(carry_cols[name]))
            for name, fold in folds.items()
        }
        joined = self._join_per_block(
            self.blocked.withColumns(local_values), carry_values, "left"
        )
        return replace(
            self, blocked=joined.withColumns(merged).drop(*carry_cols.values())
        )

    def trailing(
        self, lookback: int, build_columns: Callable[[WindowSpec], Mapping[str, Column]]
    ) -> "Timeline":
        """Add window columns that read at most ``lookback`` preceding rows.

        ``build_columns`` receives an ordered window without a frame. Each block is temporarily padded with the
        ``lookback`` rows before it, which may span several earlier blocks.
        """
        window_cols = dict(build_columns(self._window_in_block()))
        if self.is_hot is None or lookback == 0:
            return self.with_columns(**window_cols)
        base_rows = self.blocked.withColumn(_OVERLAP_COL, lit(False))
        padded = base_rows.unionByName(
            self._rows_before_each_block(lookback).withColumn(_OVERLAP_COL, lit(True))
        )
        return replace(
            self,
            blocked=padded.withColumns(window_cols)
            .where(~col(_OVERLAP_COL))
            .drop(_OVERLAP_COL),
        )

    def _rows_before_each_block(self, lookback: int) -> DataFrame:
        window = self._window_over_blocks()
        block_ends = self._hot_blocks(count("*").alias("rows")).select(
            *self.keys,
            BLOCK_COL,
            F.sum("rows").over(window).alias("end"),
            lead(BLOCK_COL).over(window).alias("next"),
        )
        # A block supplies overlap rows to the successor of every block that ends less than ``lookback`` rows after it.
        overlap_window = (
            Window.partitionBy(*self.keys).orderBy("end").rangeBetween(0, lookback - 1)
        )
        overlap_targets = (
            block_ends.withColumn(
                "behind", collect_list(struct("next", "end")).over(overlap_window)
            )
            .withColumn("behind", explode("behind"))
            .where(isnotnull("behind.next"))
            .select(
                *self.keys,
                BLOCK_COL,
                col("behind.next").alias("_borrower"),
                (lookback - (col("behind.end") - col("end"))).alias("_rows_lent"),
            )
        )
        rank_from_end = col("_from_end")
        tail_rows = (
            self.blocked.where(self.is_hot)
            .withColumn(
                "_from_end", row_number().over(self.reversed()._window_in_block())
            )
            .where(rank_from_end <= lookback)
        )
        overlap_rows = self._join_per_block(tail_rows, overlap_targets, "inner").where(
            rank_from_end <= col("_rows_lent")
        )
        return overlap_rows.withColumn(BLOCK_COL, col("_borrower")).select(
            *self.blocked.columns
        )

    def _hot_blocks(self, *aggregates: Column) -> DataFrame:
        return (
            self.blocked.where(self.is_hot)
            .groupBy(*self.keys, BLOCK_COL)
            .agg(*aggregates)
        )

    def _join_per_block(
        self, df: DataFrame, block_values: DataFrame, how: str
    ) -> DataFrame:
        """Broadcast join per-block values. Safe at any scale: hot keys total only a few blocks per shuffle partition."""
        # Wrapping the keys in a struct makes the join null-safe.
        block_id = struct(*self.keys, BLOCK_COL)
        lookup = checkpoint(
            block_values.withColumn(_BLOCK_ID_COL, block_id).drop(*self.keys, BLOCK_COL)
        )
        return (
            df.withColumn(_BLOCK_ID_COL, block_id)
            .join(broadcast(lookup), _BLOCK_ID_COL, how)
            .drop(_BLOCK_ID_COL)
        )

    def _window_in_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK_COL).orderBy(
            *map(self._directed, self.order)
        )

    def _window_over_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self._directed(BLOCK_COL))

    def _directed(self, name: str) -> Column:
        return desc(name) if self.descending else asc(name)


def _assign_quantile_blocks(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], block_size: int
) -> tuple[Column, Column]:
    """Return expressions for whether a row's key exceeds ``block_size`` rows and, if so, its block number.

    The block number is the count of boundaries at or before the row. Hot keys have one boundary per ``block_size``
    rows, so their number is bounded by cluster size, not data volume. The boundaries are embedded as a literal
    that each row binary-searches, so block assignment is deterministic.
    """
    sort_key = struct(*keys, *order_cols)
    sample, samples_per_block = sample_for_splits(
        df.select(*keys, sort_key.alias("cut")), block_size
    )
    boundary_summary = (
        sample.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy("cut"))
        )
        .groupBy(*keys, ceil(col("rank") / samples_per_block).alias(BLOCK_COL))
        .agg(F.min("cut").alias("cut"))
        .where(col(BLOCK_COL) > 1)
        .agg(
            count("*"),
            collect_set(xxhash64(*keys)),
            to_json(collect_list("cut"), UTC_JSON_OPTIONS),
        )
    )
    num_boundaries, hot_key_hashes, boundaries_json = boundary_summary.first()
    boundaries = sort_array(
        from_json(
            lit(boundaries_json),
            ArrayType(sample.schema["cut"].dataType),
            UTC_JSON_OPTIONS,
        )
    )
    search_steps = lit([1 << bit for bit in range(num_boundaries.bit_length(), -1, -1)])
    block_number = aggregate(
        search_steps,
        lit(0),
        lambda acc, step: when(
            get(boundaries, acc + step - 1) <= sort_key, acc + step
        ).otherwise(acc),
    )
    return xxhash64(*keys).isin(hot_key_hashes), block_number


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
