"""Multi-pattern matching (Wu and Manber, 1994) over integer symbols such as token IDs."""

import numpy as np

from candleworks.llm.words import HASH_MULTIPLIER

# Symbols per lane. The text is split into lanes whose cursors all advance in one vectorised NumPy step.
_LANE = 128

_PREFIX_BITS = 32


class WuManber:
    """Finds all occurrences of distinct, equal-length patterns, given as the rows of ``patterns``.

    The shift table maps the block of symbols at a cursor to the distance the cursor can advance without missing a
    match. Where the shift is zero, the block's hash bucket lists the patterns that end with it, sorted by prefix
    hash. Candidates whose prefix and suffix hashes both match are then verified symbol by symbol.
    """

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        num_patterns, self.length = patterns.shape
        self._block = min(3, (self.length + 1) // 2)
        max_shift = self.length - self._block + 1
        self._bits = min((8 * num_patterns * max_shift).bit_length(), 24)

        symbols = patterns.ravel()
        pattern_starts = np.arange(num_patterns) * self.length
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for end in range(self._block - 1, self.length):
            self._shifts[self._hash(symbols, pattern_starts + end, self._bits)] = (
                self.length - 1 - end
            )
        keys = self._bucket_keys(symbols, pattern_starts)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and pattern indices of all matches."""
        starts = self._possible_ends(text) - (self.length - 1)
        keys = self._bucket_keys(text, starts)
        entries = np.searchsorted(self._keys, keys)
        bucket_ends = np.searchsorted(self._keys, keys, side="right")
        matches = np.full(len(starts), -1)
        while len(pending := np.flatnonzero((entries < bucket_ends) & (matches < 0))):
            candidates = self._bucketed[entries[pending]]
            is_match = (
                text[starts[pending, None] + np.arange(self.length)]
                == self.patterns[candidates]
            ).all(axis=1)
            matches[pending[is_match]] = candidates[is_match]
            entries += 1
        return starts[matches >= 0], matches[matches >= 0]

    def _possible_ends(self, text: np.ndarray) -> np.ndarray:
        cursors = np.arange(self.length - 1, len(text), _LANE)
        lane_ends = np.minimum(cursors + _LANE, len(text))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash(text, cursors, self._bits)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < lane_ends
            cursors = cursors[in_bounds]
            lane_ends = lane_ends[in_bounds]
        return np.concatenate(candidate_ends)

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_hash = self._hash(symbols, starts + self.length - 1, self._bits)
        return suffix_hash << _PREFIX_BITS | self._hash(
            symbols, starts + self._block - 1, _PREFIX_BITS
        )

    def _hash(self, symbols: np.ndarray, ends: np.ndarray, bits: int) -> np.ndarray:
        """Hash the blocks whose last symbols are at ``ends``."""
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = (
                hashes + symbols[ends - offset].astype(np.uint64)
            ) * HASH_MULTIPLIER
        return (hashes >> (64 - bits)).view(np.int64)
