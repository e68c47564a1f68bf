"""Score document quality by k-nearest neighbours over labelled documents in a latent semantic space.

Each text has three families of terms: words, word shapes (case, length, trailing punctuation) and the distance to
each word's previous occurrence. The top singular vectors of the labelled documents' term matrix span the latent
space. The labelled vectors are broadcast, and every document is compared with all of them in an exact search.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from candleworks.llm.tables import bounded_sample, join_sample_texts
from candleworks.llm.tasks import make_text_udf
from candleworks.llm.words import SHAPES, Words, mix64

THRESHOLD = 0.7

_WORD_TERMS = 512
_SHAPE_TERMS = 480
_GAP_TERMS = 32
_TERMS = _WORD_TERMS + _SHAPE_TERMS + _GAP_TERMS

_BLOCK_ROWS = 128


@dataclass(frozen=True)
class QualityModel:
    centre: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, texts: pa.Array) -> np.ndarray:
        return _project_to_latent(_term_weights(texts), self.centre, self.directions)

    def scores(self, texts: pa.Array) -> pa.Array:
        if not len(self.labels):
            return pa.array(np.full(len(texts), 0.5))
        latent = self.latent(texts)
        blocks = np.split(latent, range(_BLOCK_ROWS, len(latent), _BLOCK_ROWS))
        return pa.array(
            np.concatenate([self._vote(block @ self.vectors.T) for block in blocks])
        )

    def _vote(self, cosines: np.ndarray) -> np.ndarray:
        """Return the cosine-weighted mean label of each row's nearest neighbours.

        Ties with the k-th neighbour are included, so the order of the labelled documents does not matter.
        """
        kth_index = max(cosines.shape[1] - self.neighbours, 0)
        min_cosine = np.maximum(
            np.partition(cosines, kth_index, axis=1)[:, kth_index],
            np.finfo(np.float32).tiny,
        )
        rows, cols = np.nonzero(cosines >= min_cosine[:, None])
        weights = cosines[rows, cols]
        total_weight, positive_weight = (
            np.bincount(rows, votes, len(cosines))
            for votes in (weights, weights * self.labels[cols])
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.zeros(len(cosines)),
            where=total_weight > 0,
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = 8192,
    dimensions: int = 32,
    neighbours: int = 9,
    seed: int = 0,
) -> QualityModel:
    """Train on at most ``sample_size`` full documents that have a ``quality`` of 0 or 1 in ``labels``.

    Other label values are ignored, and multiple labels for the same document are averaged.
    """
    valid_labels = labels.where(col("quality").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = bounded_sample(
        valid_labels.groupBy("doc_id").agg(avg("quality").alias("label")),
        "doc_id",
        sample_size,
        seed,
    )
    packed_terms = make_text_udf(
        documents.sparkSession, _packed_term_weights, "binary"
    )("text")
    sample = (
        join_sample_texts(documents, sampled_labels)
        .select("doc_id", "label", packed_terms.alias("terms"))
        .toArrow()
    )
    sample = sample.sort_by("doc_id")
    terms = np.frombuffer(b"".join(sample["terms"].to_pylist()), np.float32).reshape(
        -1, _TERMS
    )

    # Count one extra empty text in the mean, so that a single labelled document is not centred to the zero vector.
    centre = terms.sum(axis=0) / (len(terms) + 1)
    centred = terms - centre
    directions = np.linalg.eigh(centred.T @ centred)[1][:, -dimensions:].copy()
    return QualityModel(
        centre,
        directions,
        _project_to_latent(terms, centre, directions),
        sample["label"].to_numpy(),
        neighbours,
    )


def score(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column with the cosine-weighted mean label of each row's nearest neighbours.

    A text with no words, or no neighbour with positive cosine similarity, scores 0. If the model has no labelled
    documents, every row scores 0.5.
    """
    return documents.withColumn(
        "score", make_text_udf(documents.sparkSession, model.scores, "double")("text")
    )


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return relative term frequencies per text and family, square-root scaled so frequent terms do not dominate."""
    words = Words.of(texts)
    shapes = Words.of(texts, SHAPES)
    hashes = words.hashes()
    text_indices = words.text_numbers
    length_buckets = np.minimum(shapes.lengths // 3, 4).astype(np.uint64)
    shape_hashes = mix64(shapes.tails(2) << 16 | shapes.heads(1) << 8 | length_buckets)
    families = (
        (hashes % _WORD_TERMS).view(np.int64),
        (shape_hashes % _SHAPE_TERMS).view(np.int64) + _WORD_TERMS,
        _gap_classes(hashes, text_indices) + _WORD_TERMS + _SHAPE_TERMS,
    )
    counts = sum(
        np.bincount(text_indices * _TERMS + terms, minlength=len(texts) * _TERMS)
        for terms in families
    )
    return np.sqrt(
        counts.reshape(-1, _TERMS) / np.maximum(words.counts, 1)[:, None],
        dtype=np.float32,
    )


def _gap_classes(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence in the same text, or 0 if none."""
    packed = np.sort(
        mix64(hashes + text_indices.view(np.uint64)) >> 31 << 31
        | np.arange(len(hashes), dtype=np.uint64)
    )
    positions = (packed & (2**31 - 1)).view(np.int64)
    word_keys = packed >> 31
    gaps = np.zeros(len(hashes), np.int64)
    gaps[positions[1:]] = np.diff(positions) * (
        (np.diff(word_keys) == 0) & (np.diff(text_indices[positions]) == 0)
    )
    return np.frexp(gaps)[1]


def _packed_term_weights(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for row in _term_weights(texts)], pa.binary())


def _project_to_latent(
    terms: np.ndarray, centre: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    """Project term weights to unit vectors in the latent space. Texts with no terms map to the zero vector."""
    vectors = (terms - centre) @ directions * terms.any(axis=1, keepdims=True)
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(np.float32).tiny
    )
