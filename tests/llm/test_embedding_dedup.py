"""Tests that Hamming LSH finds the same near-duplicate pairs as brute force and counts each pair once."""

import numpy as np
import pytest

from candleworks.llm.embedding_dedup import find_near_duplicate_vectors
from candleworks.llm.quantisation import learn_rotation
from candleworks.llm.tables import TABLE_SCHEMAS
from tests.llm import corpora
from tests.support import collect_sorted_rows, table


def compute_reference_duplicates(
    vectors: np.ndarray, labels: np.ndarray
) -> list[tuple[int, int, int, bool]]:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    components = corpora.find_connected_components(
        range(len(labels)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), min_id, min_id == vec_id)
        for vec_id, min_id in components.items()
    ]


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a randomly rotated unit vector with the given cosine similarity to each input vector."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    noise = rng.standard_normal(unit_vectors.shape)
    noise -= unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )


def embeddings(spark, vectors: np.ndarray, labels: np.ndarray):
    rows = list(zip(range(len(labels)), vectors.tolist(), labels.tolist()))
    return corpora.with_conflicting_columns(
        table(spark, TABLE_SCHEMAS["embeddings"], rows)
    )


def test_tiled_dense_cluster_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((150, 48))
    dense_cluster = rotate_vectors(np.tile(base[0], (120, 1)), 0.996, rng)
    near = rotate_vectors(base[:60], 0.995, rng)
    far = rotate_vectors(base[60:], 0.97, rng)
    vectors = np.vstack(
        [base, dense_cluster, dense_cluster[:30], 3 * near, near[:9], far]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    result_df = find_near_duplicate_vectors(
        embeddings(spark, vectors, labels), chunk_vectors=16
    )
    assert collect_sorted_rows(result_df) == compute_reference_duplicates(
        vectors, labels
    )


@pytest.mark.parametrize("dimensions, offset", [(64, 0.0), (200, 1.5)])
def test_recall_is_high_at_similarity_threshold(spark, dimensions, offset):
    """A nonzero offset makes all vectors point in roughly the same direction."""
    rng = np.random.default_rng(7)
    originals = rng.standard_normal((600, dimensions)) + offset
    vectors = np.vstack([originals, rotate_vectors(originals, 0.9801, rng)]).astype(
        np.float32
    )
    labels = np.zeros(1200, int)
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(embeddings(spark, vectors, labels), sample_size=300)
    )
    counts = np.array(
        [
            [row[1] for row in rows]
            for rows in (actual, compute_reference_duplicates(vectors, labels))
        ]
    )
    assert (counts[0] <= counts[1]).all() and counts[0].sum() >= 0.98 * counts[1].sum()


def test_learned_rotation_is_orthonormal_and_reduces_quantisation_error():
    rng = np.random.default_rng(12)
    vectors = (
        rng.choice([-1.0, 1.0], (500, 4)) @ np.linalg.qr(rng.standard_normal((4, 4)))[0]
    )
    initial, learned = (
        learn_rotation(vectors, 4, np.random.default_rng(0), steps) for steps in (0, 20)
    )
    assert learned.T @ learned == pytest.approx(np.eye(4), abs=1e-9)
    assert np.abs(vectors @ learned).mean() > np.abs(vectors @ initial).mean()


def test_invalid_vectors_have_no_matches(spark):
    invalid = [
        (None, 0),
        ([], 0),
        ([0.0, 0.0], 0),
        ([1.0, None], 0),
        ([1.0, np.nan], 0),
        ([np.inf, 1.0], 0),
        ([1.0], None),
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(invalid * 2)]
    rows += [(20, [1e30, 0.0], 0), (21, [1e-30, 0.0], 0), (21, [1e-30, 0.0], 0)]
    rows += [(22, [1.0, 0.0, 0.0], 0), (None, [1.0], 0)]
    input_df = table(spark, TABLE_SCHEMAS["embeddings"], rows)
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(2 * len(invalid))]
    assert collect_sorted_rows(find_near_duplicate_vectors(input_df)) == [
        *singletons,
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
    ]
    assert collect_sorted_rows(find_near_duplicate_vectors(input_df.limit(0))) == []
