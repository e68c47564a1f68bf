"""Exact pairwise Pearson correlations between symbols, computed over their overlapping hours.

Every pair of symbols with enough returns must be compared, but the cross join is never materialised. Symbols are
hashed into tiles, and time is split into fixed-length slabs. For each tile pair, a task streams the shared slabs,
accumulates moments using matrix products, and emits only candidate pairs: each symbol's top-k peers, or a spanning
forest of the strongly correlated pairs. Its memory use and output size depend only on the tile size.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    rint,
    row_number,
    sort_array,
    struct,
    unix_micros,
    xxhash64,
)

from candleworks.functions.times import HOUR, floor_div
from candleworks.operators.components import connected_components
from candleworks.operators.skew import SkewAwareLookup, lookup_join
from candleworks.settings import get_shuffle_partitions
from candleworks.storage import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_SYMBOLS = 768
SLAB_HOURS = 1024

# Correlations are rounded to this many decimals for ranking, so floating-point noise does not break ties.
_TIE_DECIMALS = 12

# An M2 (sum of squared deviations) below this fraction of the sum of squares indicates catastrophic cancellation
# and is recomputed with the two-pass algorithm.
_CANCELLATION_THRESHOLD = 1e-3

# Selects (row, column) indices from a symmetric correlation matrix in which missing values are NaN.
_PairSelector = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def find_top_correlated_peers(
    returns: DataFrame,
    peers: int = 5,
    min_shared: int = 20,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Return the most correlated peers of each symbol in hourly ``returns``, breaking ties by name."""
    tiles = _SymbolTiles(returns, tile_symbols, min_shared)
    rank_window = Window.partitionBy("a").orderBy(
        rint(col("correlation") * 10**_TIE_DECIMALS).desc(), "b"
    )
    # Spark pushes the rank limit down into each task before the shuffle.
    ranked = tiles.compare(partial(_select_top_k_per_row, peers)).withColumn(
        "place", row_number().over(rank_window)
    )
    top_peers = ranked.where(col("place") <= peers)
    return top_peers.selectExpr(
        "a as symbol", "b as peer", "place", "shared_hours", "correlation"
    )


def find_correlated_groups(
    returns: DataFrame,
    threshold: float = 0.8,
    min_shared: int = 20,
    tile_symbols: int = TILE_SYMBOLS,
) -> DataFrame:
    """Group symbols into connected components, linking pairs with a correlation of at least ``threshold``.

    Each group is named after its alphabetically first symbol.
    """
    tiles = _SymbolTiles(returns, tile_symbols, min_shared)
    members = connected_components(
        tiles.symbols,
        "symbol",
        tiles.compare(partial(_build_spanning_forest, threshold)),
    )
    groups = members.groupBy("component").agg(
        F.min("symbol").alias("group_name"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).select(
        "symbol", "group_name", "group_size"
    )


class _SymbolTiles:
    """Symbols hash-partitioned into tiles. Slots within a tile are in name order, so both break ties the same way."""

    def __init__(self, returns: DataFrame, tile_symbols: int, min_shared: int):
        returns = checkpoint(returns)
        return_counts = checkpoint(returns.groupBy("symbol").count())
        eligible_symbols = return_counts.where(col("count") >= min_shared).select(
            "symbol"
        )
        num_tiles = eligible_symbols.count() // tile_symbols + 1
        tiled = eligible_symbols.withColumn(
            "tile", pmod(xxhash64("symbol"), lit(num_tiles))
        )
        slot = row_number().over(Window.partitionBy("tile").orderBy("symbol")) - 1
        self._slots = SkewAwareLookup(tiled.withColumn("slot", slot), ["symbol"])
        self._min_shared = min_shared
        self.symbols, self.returns = return_counts.select("symbol"), self._slots.join(
            returns
        )

    def compare(self, select_pairs: _PairSelector) -> DataFrame:
        """Correlate every tile pair and return the symbol pairs (``a``, ``b``) chosen by ``select_pairs``."""
        min_shared = self._min_shared
        num_slots = (self._slots.table.agg(F.max("slot")).first()[0] or 0) + 1

        def compare_tiles(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            moments = np.zeros((6, num_slots, num_slots))
            for batch in batches:
                for left, right in zip(batch["left"], batch["right"]):
                    _merge_slab_moments(
                        moments, left["cells"].values, right["cells"].values
                    )
            shared_hours, correlation = _build_correlation_matrices(
                moments, key[0] == key[1], min_shared
            )
            rows, columns = select_pairs(correlation)
            padding = pa.nulls(
                num_slots - len(left["names"]), left["names"].values.type
            )
            names = pa.concat_arrays(
                [left["names"].values, padding, right["names"].values]
            )
            yield pa.record_batch(
                [
                    names.take(rows),
                    names.take(columns),
                    shared_hours[rows, columns],
                    correlation[rows, columns],
                ],
                names=["a", "b", "shared_hours", "correlation"],
            )

        schema = "a string, b string, shared_hours bigint, correlation double"
        return (
            self._shared_slabs()
            .groupBy("tile_a", "tile_b")
            .applyInArrow(compare_tiles, schema)
        )

    def _shared_slabs(self) -> DataFrame:
        """Return the ``left`` and ``right`` panels for each tile pair and each slab in which both have returns."""
        names = self._slots.table.groupBy("tile").agg(
            sort_array(collect_list("symbol")).alias("names")
        )
        panels = checkpoint(self._panels().join(names, "tile"))
        tiles_per_slab = panels.groupBy("phase", "slab").agg(
            collect_list("tile").alias("others")
        )
        panel = struct("names", "cells")
        return (
            lookup_join(panels, tiles_per_slab, ["phase", "slab"])
            .select(
                "phase",
                "slab",
                "tile",
                panel.alias("panel"),
                explode("others").alias("other"),
            )
            .withColumns(
                {"tile_a": least("tile", "other"), "tile_b": greatest("tile", "other")}
            )
            # The comparison is compute-heavy relative to its input size, so the partitions must not be coalesced.
            .repartition(
                get_shuffle_partitions(self.returns.sparkSession), "tile_a", "tile_b"
            )
            .groupBy("tile_a", "tile_b", "phase", "slab")
            .agg(
                min_by("panel", "tile").alias("left"),
                max_by("panel", "tile").alias("right"),
            )
        )

    def _panels(self) -> DataFrame:
        """Collect returns into one row per tile, slab and ``phase`` (the timestamp's offset within the hour)."""
        epoch_micros = unix_micros("open_time")
        hour = floor_div(epoch_micros, HOUR)
        cell = struct(
            "slot", pmod(hour, lit(SLAB_HOURS)).cast("int").alias("hour"), "log_return"
        )
        return self.returns.groupBy(
            pmod(epoch_micros, lit(HOUR)).alias("phase"),
            floor_div(hour, SLAB_HOURS).alias("slab"),
            "tile",
        ).agg(collect_list(cell).alias("cells"))


def _merge_slab_moments(
    moments: np.ndarray, left_cells: pa.StructArray, right_cells: pa.StructArray
) -> None:
    """Merge one slab into ``moments`` in place, using the pairwise update of Chan, Golub and LeVeque (1979)."""
    (left_slots, left), (right_slots, right) = _build_returns_matrix(
        left_cells
    ), _build_returns_matrix(right_cells)
    index = (slice(None), *np.ix_(left_slots, right_slots))
    old = moments[index]
    new = _compute_slab_moments(left, right)
    weight = new[0] / np.maximum(old[0] + new[0], 1)
    delta = new[1:3] - old[1:3]
    correction = (
        old[0] * weight * np.stack([delta[0] ** 2, delta[1] ** 2, delta[0] * delta[1]])
    )
    moments[index] = np.concatenate(
        [old[:1] + new[:1], old[1:3] + delta * weight, old[3:] + new[3:] + correction]
    )


def _build_returns_matrix(cells: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct slots and their slot-by-hour returns matrix, with NaN for missing values."""
    slots, hours, values = (
        field.to_numpy(zero_copy_only=False) for field in cells.flatten()
    )
    unique_slots, rows = np.unique(slots, return_inverse=True)
    matrix = np.full((len(unique_slots), SLAB_HOURS), np.nan)
    matrix[rows, hours] = values
    return unique_slots, matrix


def _compute_slab_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the count, both means, both M2 values and the co-moment of each row pair over its shared hours."""
    mask_x = (~np.isnan(left)).astype(float)
    mask_y = (~np.isnan(right)).astype(float)
    centre_x = np.nanmean(left, axis=1, keepdims=True)
    centre_y = np.nanmean(right, axis=1, keepdims=True)
    x = np.nan_to_num(left - centre_x)
    y = np.nan_to_num(right - centre_y)
    count = mask_x @ mask_y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    mean_x = x @ mask_y.T / np.maximum(count, 1)
    mean_y = mask_x @ y.T / np.maximum(count, 1)
    m2_x = sum_sq_x - count * mean_x**2
    m2_y = sum_sq_y - count * mean_y**2
    co_moment = x @ y.T - count * mean_x * mean_y
    moments = np.stack(
        [count, centre_x + mean_x, centre_y.T + mean_y, m2_x, m2_y, co_moment]
    )

    is_unstable = (m2_x < _CANCELLATION_THRESHOLD * sum_sq_x) | (
        m2_y < _CANCELLATION_THRESHOLD * sum_sq_y
    )
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        moments[:, row, is_unstable[row]] = _compute_two_pass_moments(
            left[row], right[is_unstable[row]]
        )
    return moments


def _compute_two_pass_moments(row: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
    """Compute the slab moments with the two-pass algorithm. Constant values give an M2 of exactly zero."""
    paired = np.where(
        np.isnan(row) | np.isnan(other_rows),
        np.nan,
        np.stack(np.broadcast_arrays(row, other_rows)),
    )
    min_values = np.nanmin(paired, axis=2, keepdims=True)
    means = min_values + np.nanmean(paired - min_values, axis=2, keepdims=True)
    x, y = paired - means
    return np.stack(
        [
            (~np.isnan(x)).sum(axis=1),
            *means[..., 0],
            *np.nansum([x * x, y * y, x * y], axis=2),
        ]
    )


def _build_correlation_matrices(
    moments: np.ndarray, same_tile: bool, min_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build symmetric shared-hour and correlation matrices over the slots of one tile or two concatenated tiles."""
    count, _, _, m2_x, m2_y, co_moment = moments
    offset = 0 if same_tile else len(count)
    is_valid = (count >= min_shared) & (m2_x > 0) & (m2_y > 0)
    pairs = np.nonzero(np.triu(is_valid, 1) if same_tile else is_valid)
    rows, columns = pairs[0], pairs[1] + offset
    shared_hours = np.zeros((len(count) + offset,) * 2, dtype=np.int64)
    correlation = np.full(shared_hours.shape, np.nan)
    shared_hours[rows, columns] = shared_hours[columns, rows] = count[pairs]
    correlation[rows, columns] = correlation[columns, rows] = np.clip(
        co_moment[pairs] / np.sqrt(m2_x[pairs] * m2_y[pairs]), -1, 1
    )
    return shared_hours, correlation


def _select_top_k_per_row(
    peers: int, correlation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    top_indices = np.argsort(
        -np.rint(correlation * 10**_TIE_DECIMALS), axis=1, kind="stable"
    )[:, :peers]
    rows, ranks = np.nonzero(
        ~np.isnan(np.take_along_axis(correlation, top_indices, axis=1))
    )
    return rows, top_indices[rows, ranks]


def _build_spanning_forest(
    threshold: float, correlation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each node to the lowest-indexed node in its connected component of the thresholded correlation graph."""
    adjacency = correlation >= threshold
    nodes = labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return nodes[labels != nodes], labels[labels != nodes]
        labels = min_labels[min_labels]
