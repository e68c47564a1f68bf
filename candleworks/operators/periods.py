"""Range join of events to validity periods that avoids a per-key cross product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    unix_micros,
)

from candleworks.functions.times import floor_div
from candleworks.operators.skew import SkewAwareLookup
from candleworks.storage import checkpoint

_GRID_COLUMNS = ("_origin", "_horizon", "_width")
_CELL_COL = "_cell"

# Maximum grid cells per key, which also caps the number of rows that one period can explode into.
_MAX_CELLS = 1 << 20


class PeriodIndex:
    """Grid index of ``[valid_from, valid_to)`` periods per key, where a null ``valid_to`` means open-ended.

    Each key's time range is binned into cells as wide as its mean period length, and a period is indexed in
    every cell that it overlaps. This yields at most three entries per period on average, regardless of how
    the lengths vary, and each event is compared only with nearby periods. All timestamps after a key's last
    period boundary map to its last cell.
    """

    def __init__(self, periods: DataFrame, key: str):
        periods = checkpoint(
            periods.where(isnull("valid_to") | (col("valid_to") > col("valid_from")))
        )
        start = unix_micros("valid_from")
        end = unix_micros("valid_to")
        horizon = F.max(coalesce(end, start))
        mean_end = avg(coalesce(end, lit(0))) + horizon * avg(end.isNull().cast("int"))
        grids = periods.groupBy(key).agg(
            F.min(start).alias("_origin"),
            horizon.alias("_horizon"),
            ceil(
                greatest(
                    mean_end - avg(start), (horizon - F.min(start) + 1) / _MAX_CELLS
                )
            ).alias("_width"),
        )
        self._grids = SkewAwareLookup(grids, [key])
        cells = explode(sequence(_cell(start), _cell(end - 1)))
        self._entries = SkewAwareLookup(
            self._grids.join(periods).withColumn(_CELL_COL, cells).drop(*_GRID_COLUMNS),
            [key, _CELL_COL],
        )

    def match(self, events: DataFrame, time_col: str) -> DataFrame:
        """Inner join each event to every period of its key that contains the ``time_col`` timestamp."""
        binned_events = (
            self._grids.join(events)
            .withColumn(_CELL_COL, _cell(unix_micros(time_col)))
            .drop(*_GRID_COLUMNS)
        )
        in_period = (col("valid_from") <= col(time_col)) & (
            isnull("valid_to") | (col(time_col) < col("valid_to"))
        )
        return (
            self._entries.join(binned_events)
            .where(in_period)
            .drop(_CELL_COL, "valid_from", "valid_to")
        )


def _cell(micros: Column) -> Column:
    return floor_div(least(micros, "_horizon") - col("_origin"), col("_width"))
