"""Suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009) and permuted LCP arrays (Kärkkäinen,
Manzini and Puglisi, 2009). Each scan runs in chunks so that it can be vectorized with NumPy.
"""

import numpy as np

from candleworks.llm.tasks import lengths_to_offsets, concat_ranges, run_bounds
from candleworks.llm.words import sliding_uint64

# Marks a slot that the scan has not filled yet. Slots to be skipped hold suffix 0, which induces nothing.
_PENDING = -1

_MIN_LOOKAHEAD = 1024
_EDGE = np.ones(1, bool)
_COMPARE_BATCH_WORDS = 1 << 16


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of the suffixes of ``data`` in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.uint16)
    symbols[:-1] = np.frombuffer(data, np.uint8)
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def permuted_lcp_array(data: bytes, suffixes: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's longest common prefix (LCP) length with its predecessor in ``suffixes``.

    Where the predecessor advances together with the position, the LCP simply decreases by one. Only the remaining
    (irreducible) values are computed by direct comparison.
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffixes[1:]] = suffixes[:-1]
    text = np.frombuffer(data + b"\0", np.uint8)
    is_irreducible = np.ones(size, bool)
    is_irreducible[1:] = (predecessors[1:] != predecessors[:-1] + 1) | (
        text[: size - 1] != text.take(predecessors[:-1])
    )
    starts = np.flatnonzero(is_irreducible)
    match_ends = starts + _match_lengths(data, starts, predecessors[starts])
    return np.repeat(match_ends, np.diff(starts, append=size)) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array recursively with SA-IS. ``symbols`` must end with a unique zero sentinel."""
    counts = np.bincount(symbols)
    if counts.max() == 1:
        return np.argsort(symbols).astype(np.int32)
    symbols = symbols.astype(np.min_scalar_type(len(counts) - 1))
    run_offsets = run_bounds(symbols)
    is_s_type = _classify_suffix_types(symbols, run_offsets)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    sorter = _InducedSorter(symbols, is_s_type, counts, run_offsets)

    partially_sorted = sorter.sort_from(
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1).take(
        partially_sorted[is_lms.take(partially_sorted)]
    )
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    return sorter.sort_from(lms_positions.take(_sort_suffixes(ranks)))


def _classify_suffix_types(symbols: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols takes its last position's type."""
    is_ascending = np.append(symbols[:-1] < symbols[1:], True)
    return np.repeat(is_ascending[run_offsets[1:] - 1], np.diff(run_offsets))


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring, given their sorted ``order``."""
    starts = lms_positions.take(order)
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1).take(order)
    same_length_pairs = np.flatnonzero(lengths[1:] == lengths[:-1])
    pair_lengths = lengths[same_length_pairs]
    flat_symbols = symbols.take(concat_ranges(starts, lengths))
    offsets = lengths_to_offsets(lengths)
    positions = concat_ranges(offsets[same_length_pairs], pair_lengths)
    mismatches = np.flatnonzero(
        flat_symbols.take(positions)
        != flat_symbols.take(positions + np.repeat(pair_lengths, pair_lengths))
    )
    differs_from_next = np.ones(len(order) - 1, bool)
    differs_from_next[same_length_pairs] = False
    differs_from_next[
        same_length_pairs[
            np.searchsorted(lengths_to_offsets(pair_lengths), mismatches, side="right")
            - 1
        ]
    ] = True
    ranks = np.empty(len(order), np.int32)
    ranks[order] = lengths_to_offsets(differs_from_next)
    return ranks


class _InducedSorter:
    """Induces the full suffix order from the LMS suffixes: L-type in a forward scan, S-type in a backward scan."""

    def __init__(
        self,
        symbols: np.ndarray,
        is_s_type: np.ndarray,
        counts: np.ndarray,
        run_offsets: np.ndarray,
    ):
        self.symbols = symbols
        self.bucket_ends = np.cumsum(counts)
        self.counts = counts
        self.run_starts = run_offsets[:-1].astype(np.int32).repeat(np.diff(run_offsets))
        s_type_counts = np.bincount(symbols[is_s_type], minlength=len(counts))
        slot_counts = np.column_stack([counts - s_type_counts, s_type_counts]).ravel()
        self.larger_slots = np.repeat(
            np.tile(np.array([_PENDING, 0], np.int32), len(counts)), slot_counts
        )
        # Target bucket of each suffix's left neighbour, per scan. Zero if nothing is induced into another bucket.
        neighbour_buckets = symbols[:-1] * (symbols[:-1] != symbols[1:])
        self.forward = np.zeros_like(symbols)
        self.backward = np.zeros_like(symbols)
        self.forward[1:], self.backward[1:] = (
            neighbour_buckets * ~is_s_type[:-1],
            neighbour_buckets * is_s_type[:-1],
        )

    def sort_from(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the suffix order from ``lms_suffixes``, which must be sorted at least by their first symbol."""
        order = self.larger_slots.copy()
        first_symbols = self.symbols.take(lms_suffixes)
        lms_ends = np.cumsum(np.bincount(first_symbols, minlength=len(self.counts)))
        order[
            (self.bucket_ends - lms_ends).take(first_symbols)
            + np.arange(len(lms_suffixes))
        ] = lms_suffixes
        self._scan(order, self.forward, self.bucket_ends - self.counts)
        order = np.where(self.larger_slots == _PENDING, order, _PENDING)[::-1].copy()
        order[-1] = len(order) - 1
        self._scan(order, self.backward, len(order) - self.bucket_ends)
        return order[::-1].copy()

    def _scan(
        self,
        order: np.ndarray,
        neighbour_buckets: np.ndarray,
        bucket_starts: np.ndarray,
    ) -> None:
        """Scan ``order`` left to right, appending each suffix's left neighbour to its bucket further right.

        All suffixes before the next pending slot are final, so they are processed as one chunk.
        """
        bucket_heads = bucket_starts.copy()
        cursor = 0
        lookahead = 0
        while cursor < len(order):
            if order[cursor] == _PENDING:
                self._unroll_runs(
                    order, bucket_starts[self.symbols[order[cursor - 1]]], cursor
                )
            chunk = order[cursor : cursor + lookahead + _MIN_LOOKAHEAD]
            stop = chunk.argmin()
            if chunk[stop] == _PENDING:
                chunk = chunk[:stop]
            cursor = cursor + len(chunk)
            lookahead = 2 * len(chunk)
            buckets = neighbour_buckets.take(chunk)
            inducing_indices = buckets.astype(bool).nonzero()[0]
            if not len(inducing_indices):
                continue
            inducing_indices = inducing_indices.take(
                buckets.take(inducing_indices).argsort(kind="stable")
            )
            buckets = buckets.take(inducing_indices)
            bounds = np.concatenate(
                [_EDGE, buckets[1:] != buckets[:-1], _EDGE]
            ).nonzero()[0]
            target_buckets = buckets.take(bounds[:-1]).astype(np.intp)
            sizes = bounds[1:] - bounds[:-1]
            write_offsets = bucket_heads.take(target_buckets)
            order[
                (write_offsets - bounds[:-1]).repeat(sizes)
                + np.arange(len(inducing_indices))
            ] = (chunk.take(inducing_indices) - 1)
            bucket_heads[target_buckets] = write_offsets + sizes

    def _unroll_runs(
        self, order: np.ndarray, bucket_start: int, first_pending: int
    ) -> None:
        """Fill the rest of a bucket that holds only run ends so far, stepping backwards through all runs at once.

        Inducing these suffixes one at a time would cost one scan iteration per period on periodic text.
        """
        run_ends = order[bucket_start:first_pending]
        lengths = run_ends - self.run_starts.take(run_ends)
        distances = concat_ranges(1, lengths)
        order[first_pending : first_pending + len(distances)] = (
            run_ends.repeat(lengths) - distances
        )[distances.argsort(kind="stable")]


def _match_lengths(
    data: bytes, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the LCP length in bytes for each pair of offsets. The comparison width grows as fewer pairs remain."""
    words = sliding_uint64(data)
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    lengths = np.zeros(len(left_starts), np.int64)
    active_pairs = np.arange(len(left_starts))
    while len(active_pairs):
        width = max(1, min(_COMPARE_BATCH_WORDS // len(active_pairs), len(data) // 8))
        offsets = lengths[active_pairs, None] + 8 * np.arange(width)
        left, right = (
            words[np.minimum(starts[active_pairs, None] + offsets, len(data))]
            for starts in (left_starts, right_starts)
        )
        equal_bytes = (left ^ right).view(np.uint8) == 0
        all_equal = (left == right).all(axis=1)
        lengths[active_pairs] += np.where(
            all_equal, 8 * width, equal_bytes.argmin(axis=1)
        )
        active_pairs = active_pairs[
            all_equal & (lengths[active_pairs] < max_lengths[active_pairs])
        ]
    return np.minimum(lengths, max_lengths)
