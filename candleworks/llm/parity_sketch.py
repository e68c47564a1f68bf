"""Parity sketches for bounding the Jaccard similarity of sets of 64-bit hashes.

Each element flips the bit indexed by its hash. Shared elements cancel, so the Hamming distance between two sketches
is a lower bound on the size of the sets' symmetric difference, even after XOR-folding the sketches to fewer bits.

Two sets are similar if and only if that difference is at most ``Similarity.allowance``. If their sketches are split
into the same blocks, each differing element changes one block, so at least one of any ``allowance + 1`` blocks matches
(the pigeonhole principle). With a global block ordering, each set only needs to emit its first ``allowance + 1``
blocks (prefix filtering). Each *spare* block that both sets emit beyond that prefix guarantees one more match.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from candleworks.llm.tasks import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_bounds,
)
from candleworks.llm.words import HASH_MULTIPLIER, mix64

# Maximum set size in each band. A pair of sets is matched in the band of the smaller set.
_BAND_LIMITS = 64 * 4 ** np.arange(14)

_MAX_RANKED_LOAD = 15

ELEMENTS_PER_SPARE_BLOCK = 16


@dataclass(frozen=True)
class Similarity:
    """The minimum Jaccard similarity for two sets to match, as an exact fraction."""

    least: Fraction

    @classmethod
    def of(cls, threshold: float) -> "Similarity":
        if not 0.01 <= threshold <= 1:
            raise ValueError(
                f"the similarity threshold must be between 0.01 and 1, got {threshold}"
            )
        return cls(Fraction(threshold).limit_denominator(10_000))

    def allowance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still match."""
        numerator, denominator = self.least.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.least.numerator // self.least.denominator)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.least.denominator // self.least.numerator


@dataclass(frozen=True)
class Signatures:
    """Block signatures used as join keys. ``common`` flags blocks that contain only frequent elements."""

    set_numbers: np.ndarray
    keys: np.ndarray
    common: np.ndarray


def compute_signatures(
    elements: np.ndarray,
    offsets: np.ndarray,
    frequencies: np.ndarray,
    similarity: Similarity,
) -> list[Signatures]:
    """Compute the signatures for each size band. The elements of each set must be sorted.

    Two similar sets share at least one key, plus one per ``ELEMENTS_PER_SPARE_BLOCK`` elements of the smaller set.
    """
    sizes = np.diff(offsets)
    own_band = np.searchsorted(_BAND_LIMITS, sizes)
    lowest_band = np.searchsorted(_BAND_LIMITS, similarity.smallest_partner(sizes))
    signatures = []
    for band in range(own_band.max(initial=0) + 1):
        set_ids = np.flatnonzero(
            (sizes > 0) & (lowest_band <= band) & (band <= own_band)
        )
        if not len(set_ids):
            continue
        limit = _BAND_LIMITS[band]
        max_match_size = np.where(
            sizes[set_ids] <= limit, similarity.largest_partner(sizes[set_ids]), limit
        )
        block_bits = int(
            2 * similarity.allowance(limit, similarity.largest_partner(limit)) + 1
        ).bit_length()
        indices = concat_ranges(offsets[set_ids], sizes[set_ids])
        prefix_lengths = similarity.allowance(sizes[set_ids], max_match_size) + 1
        prefix = _select_prefix_blocks(
            elements[indices],
            lengths_to_offsets(sizes[set_ids]),
            frequencies[indices],
            block_bits,
            prefix_lengths,
        )
        signatures.append(
            Signatures(
                set_ids[prefix.set_numbers],
                mix64(prefix.keys + np.uint64(band)),
                prefix.common,
            )
        )
    return signatures


def _select_prefix_blocks(
    elements: np.ndarray,
    offsets: np.ndarray,
    frequencies: np.ndarray,
    block_bits: int,
    prefix_lengths: np.ndarray,
) -> Signatures:
    """Select each set's prefix and spare blocks, ranked by rarest element and then by descending element count."""
    element_set_ids = offsets_to_row_indices(offsets)
    bounds = run_bounds(element_set_ids, elements >> (64 - block_bits))
    starts = bounds[:-1]
    block_set_ids = element_set_ids[bounds[:-1]]
    frequency_rank = np.frexp(np.minimum.reduceat(frequencies, starts))[1].astype(
        np.int64
    )
    load_rank = np.maximum(_MAX_RANKED_LOAD - np.diff(bounds), 0)
    ranked = (
        np.sort(
            block_set_ids << 42
            | frequency_rank << 36
            | load_rank << 32
            | np.arange(len(starts))
        )
        & 0xFFFFFFFF
    )

    block_offsets = np.searchsorted(starts, offsets)
    num_nonempty = np.diff(block_offsets)
    num_spare = np.diff(offsets) // ELEMENTS_PER_SPARE_BLOCK
    selected = ranked[
        concat_ranges(
            block_offsets[:-1], np.minimum(num_nonempty, prefix_lengths + num_spare)
        )
    ]
    block_hashes = np.bitwise_xor.reduceat(elements * HASH_MULTIPLIER, starts)[selected]

    # Sets with too few non-empty blocks may match only on empty ones, so they all emit empty-block keys too.
    num_empty = np.where(num_nonempty < prefix_lengths + num_spare, num_spare + 1, 0)
    return Signatures(
        np.concatenate(
            [
                block_set_ids[selected],
                offsets_to_row_indices(lengths_to_offsets(num_empty)),
            ]
        ),
        np.concatenate(
            [
                block_hashes,
                concat_ranges(0, num_empty).astype(np.uint64) * HASH_MULTIPLIER,
            ]
        ),
        np.concatenate([frequency_rank[selected] > 0, np.ones(num_empty.sum(), bool)]),
    )


def fold_sketches(elements: np.ndarray, offsets: np.ndarray, words: int) -> np.ndarray:
    """Return one row per set, holding its sketch XOR-folded to ``words`` 64-bit words."""
    sketches = np.zeros((len(offsets) - 1) * words, np.uint64)
    word_indices = offsets_to_row_indices(offsets) * words + (
        (elements >> 32) * words >> 32
    ).view(np.int64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (elements & 63))
    return sketches.reshape(-1, words)


def find_spanning_edges(
    elements: np.ndarray,
    offsets: np.ndarray,
    component_ids: np.ndarray,
    similarity: Similarity,
) -> list[tuple[int, int]]:
    """Return pairs of ``component_ids`` forming a spanning forest of the components connected by similar sets.

    Sets in the same component are not compared. Candidate pairs are filtered by size and by the Hamming distance
    between their sketches, then verified against the exact symmetric difference.
    """
    sizes = np.diff(offsets)
    component_ids = component_ids.copy()
    sketches = fold_sketches(elements, offsets, words=int(sizes.mean()) // 8 + 1)
    edges = []
    for i in range(len(sizes) - 1):
        candidates = i + 1 + np.flatnonzero(component_ids[i + 1 :] != component_ids[i])
        if not len(candidates):
            break
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        max_distances = similarity.allowance(sizes[i], sizes[candidates])
        passes_filter = (
            np.maximum(distances, np.abs(sizes[candidates] - sizes[i])) <= max_distances
        )
        current_set = elements[offsets[i] : offsets[i + 1]]
        for j, max_distance in zip(
            candidates[passes_filter].tolist(), max_distances[passes_filter].tolist()
        ):
            low, high = sorted((int(component_ids[i]), int(component_ids[j])))
            if (
                low != high
                and _symmetric_difference_size(
                    current_set, elements[offsets[j] : offsets[j + 1]]
                )
                <= max_distance
            ):
                component_ids[component_ids == high] = low
                edges.append((low, high))
    return edges


def _symmetric_difference_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the symmetric difference of two sorted sets. ``left`` must not be empty."""
    intersection_size = np.count_nonzero(
        left[np.searchsorted(left[:-1], right)] == right
    )
    return len(left) + len(right) - 2 * intersection_size
