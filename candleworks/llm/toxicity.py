"""Toxicity scoring trained only on confirmed toxic documents and unlabelled text (see ``pu_learning``).

Features are word and stem counts, so an insult is not diluted in a long text. A Spark feature selection step first
finds the features that are significantly more common in the confirmed documents than in the whole corpus. Only these
are passed to the classifier, which keeps long clean texts from accumulating spurious matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, size, xxhash64

from candleworks.llm import pu_learning
from candleworks.llm.pu_learning import Examples
from candleworks.llm.tables import (
    bounded_sample,
    join_sample_texts,
    stage,
    select_unique_documents,
)
from candleworks.llm.tasks import (
    KeyIndex,
    BroadcastValue,
    list_array,
    text_batches,
    make_text_udf,
)
from candleworks.llm.words import PUNCTUATION, Words, mix64
from candleworks.operators.skew import SkewAwareLookup

THRESHOLD = 0.7

_STEM_BYTES = (4, 5, 6, 7)

# Cap on a feature's count within one text. Further occurrences are ignored.
_MAX_OCCURRENCES = 3

# A feature is dropped if the estimated toxic fraction of the texts containing it is below this value.
_MIN_TOXIC_FRACTION = 1 / 3

# The margin of a text with no matching features, equivalent to a score of about 0.007.
_BIAS = -5.0

# Spurious matches grow with length, so the odds are divided by word count (clipped to this range) / _USUAL_TEXT.
_SHORT_TEXT = 40
_USUAL_TEXT = 600
_LONG_TEXT = 1600

_DOC_FREQUENCY_SCHEMA = "key bigint, holders bigint"


@dataclass(frozen=True)
class ToxicityModel:
    features: KeyIndex
    weights: np.ndarray

    def examples(self, words: Words) -> Examples:
        text_indices, keys = _extract_features(words)
        matched, feature_indices = self.features.find(keys)
        pairs, counts = np.unique(
            text_indices[matched] << 32 | feature_indices, return_counts=True
        )
        pairs = np.repeat(pairs, np.minimum(counts, _MAX_OCCURRENCES))
        return Examples(pairs >> 32, pairs & 0xFFFFFFFF, len(words.counts))

    def feature_lists(self, texts: pa.Array) -> pa.ListArray:
        examples = self.examples(Words.of(texts, PUNCTUATION))
        return list_array(
            np.searchsorted(examples.rows, np.arange(len(texts) + 1)),
            examples.features.astype(np.int32),
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, PUNCTUATION)
        length_penalty = np.log(
            words.counts.clip(_SHORT_TEXT, _LONG_TEXT) / _USUAL_TEXT
        )
        return pa.array(
            pu_learning.sigmoid(
                self.examples(words).margins(self.weights, _BIAS) - length_penalty
            )
        )


def train(
    documents: DataFrame,
    confirmed: DataFrame,
    prior: float,
    sample_size: int = 8192,
    seed: int = 0,
) -> ToxicityModel:
    """Train on ``documents``, with the ``doc_id`` values in ``confirmed`` as positives.

    ``prior`` is the toxic fraction of the corpus. Features are extracted from at most ``sample_size`` positives and
    counted across all documents. Weights are fitted against at most ``sample_size`` documents that contain a feature,
    reweighted to represent the whole corpus. Texts are deduplicated. With no positives, the model flags nothing.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior is a share between 0 and 1, got {prior}")
    unique_docs = select_unique_documents(documents)
    positive_ids = unique_docs.select("doc_id").join(
        confirmed.select("doc_id"), "doc_id", "left_semi"
    )
    positive_sample = join_sample_texts(
        unique_docs, bounded_sample(positive_ids, "doc_id", sample_size, seed)
    )
    positives = stage(positive_sample.select("text").distinct(), "toxicity-sample")
    deduplicated_ids = (
        unique_docs.groupBy(xxhash64("text"))
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id")
    )
    id_lookup = SkewAwareLookup(deduplicated_ids, ["doc_id"])
    corpus = id_lookup.join(unique_docs, "left_semi")
    corpus_size = id_lookup.table.count()

    keys = _select_features(positives, corpus, corpus_size, prior)
    model = ToxicityModel(KeyIndex(keys), np.zeros(len(keys)))
    if not len(keys):
        return model
    features_col = make_text_udf(
        documents.sparkSession, model.feature_lists, "array<int>"
    )("text")
    positive_features, corpus_features = (
        df.select(xxhash64("text").alias("order"), features_col.alias("features"))
        for df in (positives, corpus)
    )
    matched = stage(corpus_features.where(size("features") > 0), "toxicity-holders")
    sample = _to_examples(bounded_sample(matched, "order", sample_size, seed))
    coverage = matched.count() / corpus_size
    # Append one empty example to represent all texts with no features.
    sample_weights = np.append(
        np.full(sample.count, coverage) / sample.count, 1 - coverage
    )
    unlabelled = replace(sample, count=sample.count + 1, shares=sample_weights)
    return ToxicityModel(
        model.features,
        pu_learning.fit(
            _to_examples(positive_features), unlabelled, len(keys), prior, _BIAS
        ),
    )


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column with values from 0 to 1. Null and empty texts score low."""
    return documents.withColumn("score", _score(documents, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose :func:`score` is below ``threshold``, with their columns unchanged."""
    return documents.where(_score(documents, model) < threshold)


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    return make_text_udf(documents.sparkSession, model.scores, "double")("text")


def _extract_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each word, and of each stem (fixed-length prefix) of the longer words."""
    text_indices = [words.text_numbers]
    keys = [words.hashes()]
    prefixes = words.heads(max(_STEM_BYTES))
    for stem_bytes in _STEM_BYTES:
        has_stem = words.lengths > stem_bytes
        text_indices.append(text_indices[0][has_stem])
        keys.append(mix64(prefixes[has_stem] << (64 - 8 * stem_bytes)))
    return np.concatenate(text_indices), np.concatenate(keys)


def _count_document_frequencies(texts: pa.Array) -> pa.Table:
    """Return each feature's ``key`` and its document frequency (``holders``)."""
    text_indices, keys = _extract_features(Words.of(texts, PUNCTUATION))
    pairs = (
        pa.table({"key": keys.view(np.int64), "text": text_indices})
        .group_by(["key", "text"])
        .aggregate([])
    )
    return (
        pairs.group_by("key")
        .aggregate([("text", "count")])
        .rename_columns(["key", "holders"])
    )


def _select_features(
    positives: DataFrame, corpus: DataFrame, corpus_size: int, prior: float
) -> np.ndarray:
    """Return the keys of features overrepresented in ``positives`` relative to ``corpus``, which includes them."""
    positive_count = positives.count()
    if not positive_count:
        return np.empty(0, np.uint64)

    def is_significant(doc_freq_col: str) -> Column:
        observed = col("seen")
        expected = (col(doc_freq_col) + 1) * (positive_count / (corpus_size + 1))
        is_specific = (observed > expected) & (
            prior * observed / expected >= _MIN_TOXIC_FRACTION
        )
        # With more positives, more features pass by chance, so the threshold increases with their count.
        return is_specific & (
            observed * log(observed / expected) - observed + expected
            >= math.log(1 + positive_count / 2)
        )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            yield from _count_document_frequencies(batch["text"]).to_batches()

    positive_freqs = (
        positives.mapInArrow(count_features, _DOC_FREQUENCY_SCHEMA)
        .groupBy("key")
        .agg(F.sum("holders").alias("seen"))
    )
    # Before scanning the corpus, prune features that would fail even if no other document contained them.
    candidates = stage(
        positive_freqs.where(is_significant("seen")), "toxicity-candidates"
    )
    keys = _keys(candidates)
    broadcast_keys = BroadcastValue(corpus.sparkSession, keys)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_keys = broadcast_keys.load()
        index = KeyIndex(candidate_keys)
        totals = np.zeros(len(candidate_keys), np.int64)
        for batch in text_batches(batches):
            doc_freqs = _count_document_frequencies(batch["text"])
            matched, feature_indices = index.find(
                doc_freqs["key"].to_numpy().view(np.uint64)
            )
            totals[feature_indices] += doc_freqs["holders"].to_numpy()[matched]
        yield pa.record_batch(
            {
                "key": candidate_keys[totals > 0].view(np.int64),
                "holders": totals[totals > 0],
            }
        )

    if not len(keys):
        return keys
    by_key = (
        corpus.select("text")
        .mapInArrow(count_candidates, _DOC_FREQUENCY_SCHEMA)
        .groupBy("key")
    )
    return _keys(
        candidates.join(by_key.agg(F.sum("holders").alias("holders")), "key").where(
            is_significant("holders")
        )
    )


def _keys(features: DataFrame) -> np.ndarray:
    return np.sort(features.select("key").toArrow()["key"].to_numpy().view(np.uint64))


def _to_examples(df: DataFrame) -> Examples:
    features = df.toArrow().sort_by("order")["features"].combine_chunks()
    return Examples(
        features.value_parent_indices().to_numpy(),
        features.flatten().to_numpy(),
        len(features),
    )
