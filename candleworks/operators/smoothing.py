"""Exponential smoothing over whole histories, in parallel and without leaving the JVM.

Every smoother here is the recurrence ``y[p] = decay * y[p - 1] + impulse[p]`` with ``y[0] = 0``. Unrolled,
``y[p]`` is a sum of impulses weighted by powers of the decay, so within a chunk of rows it is a running sum.
Chunks are short enough for the weights to stay far from underflow. Each chunk starts from the totals of
the chunks before it, as far back as their weight can still be told from zero in double precision.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    pmod,
    try_divide,
    when,
)

from candleworks.functions.times import floor_div
from candleworks.storage import checkpoint

POSITION_COL = "position"

_MAX_CHUNK_ROWS = 4096

# Powers of ten: how far weights may fall within a chunk, and the whole range of a double.
_CHUNK_DECADES = 100
_DOUBLE_DECADES = 632


@dataclass(frozen=True)
class Smoother:
    impulse: Column
    decay: float


def exponential_average(value: Column, span: int) -> Smoother:
    """Starts at the first value, then moves by ``2 / (span + 1)`` of the way to each new one."""
    _validate_period(span)
    gain = 2 / (span + 1)
    return Smoother(
        when(col(POSITION_COL) == 1, value).otherwise(value * gain), 1 - gain
    )


def wilder_average(value: Column, period: int, ready_at: int) -> Smoother:
    """The plain mean of the first ``period`` values, then ``(previous * (period - 1) + value) / period``.

    The plain mean is complete at position ``ready_at``, and results before that mean nothing: the early
    values enter enlarged by exactly the decay that they will suffer until then.
    """
    _validate_period(period)
    decay = (period - 1) / period
    steps_to_go = greatest(ready_at - col(POSITION_COL), lit(0))
    return Smoother(try_divide(value / period, F.pow(lit(decay), steps_to_go)), decay)


def smooth(
    rows: DataFrame, keys: Sequence[str], smoothers: Mapping[str, Smoother]
) -> DataFrame:
    """Add one column per smoother to rows that the ``position`` column numbers within each key.

    Positions need not start at 1 but must not skip. A null impulse counts as zero.
    """
    impulses = {
        name: coalesce(smoother.impulse, lit(0.0))
        for name, smoother in smoothers.items()
    }
    decays = {
        name: smoother.decay
        for name, smoother in smoothers.items()
        if smoother.decay > 0
    }
    if not decays:
        return rows.withColumns(impulses)
    length = min(
        _MAX_CHUNK_ROWS, int(_CHUNK_DECADES / -math.log10(min(decays.values())))
    )
    step = pmod(col(POSITION_COL), lit(length)) + 1
    weights = {name: F.pow(lit(decay), length - step) for name, decay in decays.items()}
    weighted = {name: impulses[name] * weight for name, weight in weights.items()}
    # The rows feed both the chunks' totals and the running sums, and are computed only once.
    chunked = checkpoint(
        rows.withColumns(
            {"_chunk": floor_div(col(POSITION_COL), length), **impulses, **weighted}
        )
    )

    starts = (
        chunked.groupBy(*keys, "_chunk")
        .agg(*(F.sum(name).alias(name) for name in decays))
        .select(
            *keys,
            "_chunk",
            *(
                _chunk_initial_value(name, keys, decay**length).alias(f"_start_{name}")
                for name, decay in decays.items()
            ),
        )
    )
    so_far = Window.partitionBy(*keys, "_chunk").orderBy(POSITION_COL)
    smoothed = {
        name: F.sum(name).over(so_far) / weights[name]
        + col(f"_start_{name}") * F.pow(lit(decay), step)
        for name, decay in decays.items()
    }
    joined = chunked.join(starts, [*keys, "_chunk"], "left")
    return joined.withColumns(smoothed).drop(
        "_chunk", *(f"_start_{name}" for name in decays)
    )


def _chunk_initial_value(
    chunk_total: str, keys: Sequence[str], chunk_decay: float
) -> Column:
    memory = min(math.ceil(_DOUBLE_DECADES / -math.log10(chunk_decay)) + 1, 2**31 - 1)
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(-memory, -1)
    totals = collect_list(chunk_total).over(earlier)
    return aggregate(totals, lit(0.0), lambda start, added: start * chunk_decay + added)


def _validate_period(period: int) -> None:
    if period < 1:
        raise ValueError(f"a smoothing period must be at least 1, got {period}")
