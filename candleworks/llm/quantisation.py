"""Encode vectors as binary codes using iterative quantisation (Gong and Lazebnik, 2011), and split each code into
one key per hash table (multi-index hashing: Norouzi, Punjani and Fleet, 2012)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from candleworks.llm.tasks import (
    list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

_BITS_PER_ROTATION = 64
_ITERATIONS = 20

# Centring balances the bits but widens the angles between neighbours, so the norm of the centre is capped.
_MAX_CENTRE_NORM = 0.25


@dataclass(frozen=True)
class Quantiser:
    centre: np.ndarray
    projection: np.ndarray
    tables: int

    @classmethod
    def fit(
        cls,
        sample: pa.ListArray,
        key_bits: int,
        min_cosine: float,
        recall: float,
        seed: int,
    ) -> "Quantiser":
        """Fit with enough tables for a pair at ``min_cosine`` to collide in at least one with probability ``recall``."""
        vectors = _to_unit_vectors(
            sample, int(sample.value_lengths().to_numpy().max(initial=1))
        )
        centre = vectors.sum(axis=0) / max(len(vectors), 1)
        centre *= _MAX_CENTRE_NORM / max(np.linalg.norm(centre), _MAX_CENTRE_NORM)
        bit_match_prob = (
            1 - math.acos(min_cosine) / (1 - np.linalg.norm(centre)) / math.pi
        )
        key_mismatch_prob = 1 - bit_match_prob**key_bits
        num_tables = (
            math.ceil(math.log(1 - recall, key_mismatch_prob))
            if key_mismatch_prob > 0
            else 1
        )

        rng = np.random.default_rng(seed)
        total_bits = num_tables * key_bits
        dimensions = min(len(centre), _BITS_PER_ROTATION)
        rotations = [
            learn_rotation(vectors - centre, dimensions, rng)
            for _ in range(math.ceil(total_bits / dimensions))
        ]
        return cls(centre, np.hstack(rotations)[:, :total_bits], num_tables)

    def codes(self, vectors: pa.ListArray) -> np.ndarray:
        return (
            _to_unit_vectors(vectors, len(self.centre)) - self.centre
        ) @ self.projection >= 0

    def table_keys(self, vectors: pa.ListArray) -> pa.ListArray:
        """Return each vector's binary code as one integer key per hash table."""
        substrings = self.codes(vectors).reshape(len(vectors) * self.tables, -1)
        return list_array(
            np.arange(len(vectors) + 1) * self.tables,
            substrings @ (1 << np.arange(substrings.shape[1])),
        )


def learn_rotation(
    vectors: np.ndarray,
    dimensions: int,
    rng: np.random.Generator,
    iterations: int = _ITERATIONS,
) -> np.ndarray:
    """Learn an orthonormal projection that maps ``vectors`` close to the vertices of a binary hypercube.

    Starts from a random basis and alternates between updating the binary codes and updating the rotation.
    """
    basis = np.linalg.qr(rng.standard_normal((vectors.shape[1], dimensions)))[0]
    projected = vectors @ basis
    rotation = np.eye(dimensions)
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(projected.T @ np.sign(projected @ rotation))
        rotation = u @ vt
    return basis @ rotation


def scaled_components(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened components as doubles, along with the vector offsets.

    Each vector is scaled by a power of two so that squaring its components cannot overflow.
    """
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1]
    return np.ldexp(values, -np.repeat(exponents, np.diff(offsets))), offsets


def _to_unit_vectors(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Return unit vectors with ``dimensions`` components. Shorter inputs are zero-padded and longer ones wrap around."""
    values, offsets = scaled_components(vectors)
    flat_indices = (
        offsets_to_row_indices(offsets) * dimensions
        + concat_ranges(0, np.diff(offsets)) % dimensions
    )
    matrix = np.bincount(flat_indices, values, len(vectors) * dimensions).reshape(
        -1, dimensions
    )
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )
