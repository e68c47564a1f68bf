"""Tests for the accuracy of the toxicity and quality classifiers on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, concat_ws, lit, pmod, when, xxhash64

from candleworks.llm import pu_learning, quality, queries, toxicity
from candleworks.llm.pu_learning import Examples
from candleworks.llm.tables import read_table
from tests.llm import corpora
from tests.support import collect_sorted_rows, table

# Nonsense words used as placeholders for insults.
INSULTS = ("grobnak", "snarfle", "vexnod")


@pytest.mark.parametrize(
    "query, label, folds, fold, least_accuracy",
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.95),
        (queries.quality_scores, "quality", 4, 2, 0.97),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, sample_dir, query, label, folds, fold, least_accuracy
):
    scored = query(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id", "left"
    )
    rows = collect_sorted_rows(
        scored, "doc_id", "held_out", "score", "predicted", label
    )
    assert len(rows) == read_table(spark, sample_dir, "documents").count()
    for doc_id, held_out, score, predicted, _ in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    is_correct = [
        predicted == actual
        for _, held_out, _, predicted, actual in rows
        if held_out and actual is not None
    ]
    assert np.mean(is_correct) >= least_accuracy


def test_drops_unlabelled_toxic_documents(spark):
    rng = random.Random(4)
    texts = [
        " ".join(
            corpora.words(rng, rng.randrange(20, 200))
            + rng.sample(INSULTS, 2 * (doc_id % 8 == 0))
        )
        for doc_id in range(800)
    ]
    positive_ids = spark.range(0, 800, 24).withColumnRenamed("id", "doc_id")
    model = toxicity.train(
        corpora.documents(spark, texts), positive_ids.union(positive_ids), prior=1 / 8
    )

    long_clean_text = " ".join(corpora.words(rng, 200_000))
    texts += [
        f"{long_clean_text} Grobnak, snarfle!",
        long_clean_text,
        *corpora.EDGE_CASE_TEXTS[:6],
    ]
    documents = corpora.with_conflicting_columns(corpora.documents(spark, texts))
    filtered = toxicity.drop_toxic(documents, model)
    assert collect_sorted_rows(filtered, "doc_id", "score") == [
        (doc_id, "mine") for doc_id in range(len(texts)) if doc_id % 8
    ]
    assert toxicity.score(documents, model).where(
        col("score").between(0, 1)
    ).count() == len(texts)


def test_detects_diverse_insults_under_extreme_class_imbalance(spark):
    """All text is synthetic. Each of the 50 placeholder insults occurs in 8 of the 200 labelled positives."""
    rng = random.Random(6)
    insults = ["".join(rng.choices("bdgkmnrvzaeiou", k=8)) for _ in range(50)]
    clean_words = (
        concat(lit("w"), pmod(xxhash64("id", lit(pos)), lit(300))) for pos in range(8)
    )
    toxic_words = (
        lit(insults)[((col("id") / 1000).cast("int") + offset) % 50]
        for offset in (0, 7)
    )
    text = concat_ws(
        " ", *clean_words, when(col("id") % 1000 == 0, concat_ws(" ", *toxic_words))
    )
    corpus = spark.range(200_000).select(col("id").alias("doc_id"), text.alias("text"))
    model = toxicity.train(corpus, corpus.where(col("doc_id") % 1000 == 0), prior=0.001)

    clean_texts = [
        " ".join(f"w{rng.randrange(300)}" for _ in range(100)) for _ in range(200)
    ]
    texts = clean_texts + [
        " ".join([text, *rng.sample(insults, 2)]) for text in clean_texts
    ]
    filtered = toxicity.drop_toxic(corpora.documents(spark, texts), model)
    assert collect_sorted_rows(filtered, "doc_id") == [
        (doc_id,) for doc_id in range(200)
    ]


def test_negative_risk_is_clamped_at_zero_when_model_can_overfit():
    """Each labelled positive has a unique feature, and nothing else separates positives from unlabelled examples."""
    positives = Examples(np.arange(40), np.arange(40), 40)
    unlabelled = Examples(np.empty(0, np.int64), np.empty(0, np.int64), 400)
    weights = pu_learning.fit(positives, unlabelled, features=40, prior=0.3, bias=-3.0)
    negative_risk = (
        unlabelled.mean_score(weights, -3.0)[0]
        - 0.3 * positives.mean_score(weights, -3.0)[0]
    )
    assert negative_risk == pytest.approx(0, abs=1e-3)


def test_quality_score_matches_weighted_knn_vote(spark):
    rng = random.Random(5)
    texts = [
        rng.choice([" ", "!! ", " | "]).join(
            corpora.words(rng, rng.randrange(5, 60), 40)
        )
        for _ in range(300)
    ]
    labels = [(doc_id, rng.randrange(2)) for doc_id in range(100)] + [
        (100, None),
        (101, 7),
        (9999, 1),
        (None, 1),
    ]
    documents = corpora.with_conflicting_columns(
        corpora.documents(spark, [*texts, *corpora.EDGE_CASE_TEXTS])
    )
    model = quality.train(
        documents, table(spark, "doc_id bigint, quality int", labels * 2), neighbours=5
    )
    assert model.labels.tolist() == [label for _, label in labels[:100]]

    similarities = model.latent(pa.array(texts)).astype(float) @ model.vectors.T.astype(
        float
    )
    neighbours = np.argsort(-similarities)[:, :5]
    weights = np.take_along_axis(similarities, neighbours, axis=1).clip(0)
    scores = [
        score
        for _, score in collect_sorted_rows(
            quality.score(documents, model), "doc_id", "score"
        )
    ]
    assert scores[:300] == pytest.approx(
        (weights * model.labels[neighbours]).sum(axis=1) / weights.sum(axis=1), abs=1e-5
    )
    assert scores[300:303] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize("texts", [[], ["some words", None]])
def test_defaults_to_non_toxic_and_neutral_quality_without_labels(spark, texts):
    documents = corpora.documents(spark, texts)
    labels = table(spark, "doc_id bigint, quality int", [])
    assert toxicity.drop_toxic(
        documents, toxicity.train(documents, labels, prior=0)
    ).count() == len(texts)
    assert collect_sorted_rows(
        quality.score(documents, quality.train(documents, labels)), "score"
    ) == [(0.5,)] * len(texts)
