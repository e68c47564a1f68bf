"""Helpers for running NumPy code in Spark tasks: size-bounded batches, broadcast models and ragged arrays."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Bytes of text per batch. Intermediate arrays are tens of times larger, and this keeps most of them in the CPU cache.
BATCH_BYTES = 1 << 20

# Added to every row's size so that batches of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 256


class BroadcastValue[T]:
    """A value of bounded size that is broadcast to each executor once."""

    def __init__(self, spark: SparkSession, value: T):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self) -> T:
        return pickle.loads(self._pickled.value)

    def release(self) -> None:
        """Destroy all copies of the broadcast immediately rather than at the next JVM garbage collection."""
        self._pickled.destroy()


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of ``texts``, each covering at most ``batch_bytes`` bytes plus one text."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )
    for start, end in pairwise(
        run_bounds(lengths_to_offsets(row_sizes)[:-1] // batch_bytes).tolist()
    ):
        yield slice(start, end)


def text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their ``text`` column, using :func:`iter_batch_slices`."""
    for batch in batches:
        for batch_slice in iter_batch_slices(batch["text"], batch_bytes):
            yield batch[batch_slice]


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``func`` on size-bounded batches of texts.

    ``func`` is broadcast, so it can be a bound method of a large model.
    """
    broadcast_func = BroadcastValue(spark, func)

    @arrow_udf(return_type)
    def apply_to_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        loaded_func = broadcast_func.load()
        for texts in batches:
            for batch_slice in iter_batch_slices(texts):
                yield loaded_func(texts[batch_slice])

    # Mark the UDF non-deterministic so that a downstream filter on its result does not evaluate it twice.
    return apply_to_texts.asNondeterministic()


def map_groups(
    df: DataFrame,
    key_column: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, about ``batch_bytes`` each, sorted by the integer ``key_column``.

    Unlike ``applyInArrow``, this makes one call per batch rather than per group. The caller must bound group sizes.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(func, _batch_by_group(batches, key_column, batch_bytes))

    return (
        df.repartition(key_column)
        .sortWithinPartitions(key_column)
        .mapInArrow(apply_to_groups, schema)
    )


def _batch_by_group(
    batches: Iterable[pa.RecordBatch], key_column: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    buffered_bytes, last_key = 0, None
    for batch in batches:
        keys = batch[key_column].to_numpy()
        step = max(1, batch.num_rows * batch_bytes // (8 * max(batch.nbytes, 1)))
        bounds = run_bounds(keys)
        split_points = bounds[np.searchsorted(bounds, np.arange(0, len(keys), step))]
        for start, end in pairwise(
            np.unique(np.append(split_points, len(keys))).tolist()
        ):
            if buffered_bytes >= batch_bytes and keys[start] != last_key:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[start:end])
            buffered_bytes = buffered_bytes + buffer[-1].nbytes
            last_key = keys[end - 1]
    if buffer:
        yield pa.concat_batches(buffer)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class KeyIndex:
    """Lookup index for 64-bit hashes. A filter on the low bits rejects most missing keys before the binary search."""

    _SLOTS = 1 << 20

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        self._sorted = keys[self._order]
        self._taken = np.zeros(self._SLOTS, bool)
        self._taken[keys.view(np.int64) & (self._SLOTS - 1)] = True

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in ``keys`` and in the array the index was built from."""
        candidates = np.flatnonzero(
            self._taken[keys.view(np.int64) & (self._SLOTS - 1)]
        )
        positions = np.searchsorted(self._sorted[:-1], keys[candidates])
        is_match = self._sorted[positions] == keys[candidates]
        return candidates[is_match], self._order[positions[is_match]]
