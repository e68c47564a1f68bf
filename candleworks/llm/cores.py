"""Compute keys for fixed-size byte windows so that equal windows get equal keys and adjacent ones usually share a key.

A window's key is the hash of its *core*, a substring slightly longer than half the window. The core's position
depends only on the window's content, specifically its 8-byte n-gram with the minimum hash (mod-sampling, Groot
Koerkamp and Pibiri, 2024). The core rarely changes as the window slides, so a text produces about one key per third
of a window length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from candleworks.llm.tasks import lengths_to_offsets, run_bounds
from candleworks.llm.words import HASH_MULTIPLIER, sliding_uint64, mix64, encode_utf8

MIN_WINDOW_BYTES = 16

_WINDOWS_PER_BATCH = 1 << 15
_MAX_RUN_LENGTH = 1024
_NORMAL_DOUBLE = 1 << 61


class WindowRuns(NamedTuple):
    """Runs of consecutive windows that share a key, with each run's text index, start byte offset and window count."""

    keys: np.ndarray
    text_numbers: np.ndarray
    starts: np.ndarray
    windows: np.ndarray


def compute_keyed_runs(
    texts: pa.Array, window: int, stride: int | None = None
) -> WindowRuns:
    """Return runs that cover every window of every text exactly once. A repeated window's key has at least two runs.

    A core is ``stride - 1`` bytes shorter than its window. A smaller stride produces more keys, each less frequent.
    """
    encoded = encode_utf8(texts)
    offsets = lengths_to_offsets([len(text) for text in encoded])
    data = b"".join(encoded)
    if len(data) < window:
        return WindowRuns(np.empty(0, np.uint64), *np.empty((3, 0), np.int64))
    starts, keys = map(
        np.concatenate,
        zip(*_iter_core_hashes(data, window, stride or (window - 6) // 2)),
    )
    splits = np.insert(starts, np.searchsorted(starts, offsets[:-1]), offsets[:-1])
    text_indices = np.searchsorted(offsets[:-1], splits, side="right") - 1
    run_lengths = (
        np.minimum(
            np.append(splits[1:], len(data)), offsets[text_indices + 1] - window + 1
        )
        - splits
    )
    columns = (
        keys[np.searchsorted(starts, splits, side="right") - 1],
        text_indices,
        splits - offsets[text_indices],
        run_lengths,
    )
    return _merge_periodic_runs(
        WindowRuns(*(column[run_lengths > 0] for column in columns))
    )


def _merge_periodic_runs(runs: WindowRuns) -> WindowRuns:
    """Collapse consecutive runs of one key, as found in periodic text, by merging the later runs into the second."""
    is_start = np.zeros(len(runs.keys) + 1, bool)
    group_starts = run_bounds(
        runs.keys, runs.text_numbers, runs.starts // _MAX_RUN_LENGTH
    )[:-1]
    is_start[group_starts] = is_start[group_starts + 1] = True
    indices = np.flatnonzero(is_start[:-1])
    return WindowRuns(
        runs.keys[indices],
        runs.text_numbers[indices],
        runs.starts[indices],
        np.add.reduceat(runs.windows, indices),
    )


def _iter_core_hashes(
    data: bytes, window: int, stride: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per batch, the window offsets at which the core changes and the hash of each new core."""
    ngrams_per_window = window - 7
    core_bytes = window - stride + 1
    ngram_offsets = np.append(np.arange(0, core_bytes - 8, 8), core_bytes - 8)
    weights = mix64(np.arange(1, len(ngram_offsets) + 1, dtype=np.uint64)) | 1
    ngrams = sliding_uint64(data)[: len(data) - 7]
    for batch_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        ngram_hashes = (
            ngrams[
                batch_start : batch_start + _WINDOWS_PER_BATCH + ngrams_per_window - 1
            ]
            * HASH_MULTIPLIER
        )
        min_positions = _sliding_argmin(ngram_hashes, ngrams_per_window)
        core_starts = (
            min_positions
            - (min_positions - np.arange(len(min_positions), dtype=np.int32))
            // stride
            * stride
        )
        run_starts = run_bounds(core_starts)[:-1]
        chunk_hashes = ngram_hashes.take(core_starts[run_starts, None] + ngram_offsets)
        yield batch_start + run_starts, mix64(
            (chunk_hashes ^ (chunk_hashes >> 32)) @ weights
        )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` values, comparing only the upper 29 bits."""
    # Positive doubles sort like their bit patterns and, unlike 64-bit integers, have a SIMD minimum on all platforms.
    positions = np.arange(_NORMAL_DOUBLE, _NORMAL_DOUBLE + len(values), dtype=np.uint64)
    minima = (values >> 35 << 32 | positions).view(np.float64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.view(np.int64).astype(np.int32)
