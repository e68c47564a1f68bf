"""Tests that full-vocabulary word clustering keeps exact counts and does not accumulate memory across iterations."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

from candleworks.llm import class_lm, exchange, word_classes
from candleworks.llm.words import Words
from tests.llm import corpora
from tests.support import (
    FORCE_SKEW_HANDLING_CONF,
    configured,
    collect_sorted_rows,
    table,
)

# Synthetic language: two articles with disjoint sets of nouns, one self-bigram and one high-frequency bigram.
TEXTS = [
    *(f"{('la', 'el')[i % 2]} n{i}" for i in range(12)),
    "ho ho ho",
    *["la n0"] * 300,
    "",
    None,
]
NUM_CLASSES = 5


def hash_words(text: str | None) -> list[int]:
    return Words.of(pa.array([text], pa.string())).hashes().view(np.int64).tolist()


def fit_word_classes(spark: SparkSession) -> tuple[dict[int, int], list[list[float]]]:
    counts = Counter(key for text in TEXTS for key in hash_words(text))
    initial_rows = [
        (key, count, 1 + i % (NUM_CLASSES - 1))
        for i, (key, count) in enumerate(counts.items())
    ]
    initial_df = table(
        spark, "key bigint, count bigint, word_class bigint", initial_rows
    )
    classes_df, class_bigrams = word_classes.cluster_words(
        corpora.documents(spark, TEXTS).select("text"), initial_df, NUM_CLASSES
    )
    return (
        dict(collect_sorted_rows(classes_df, "key", "word_class")),
        class_bigrams.tolist(),
    )


def test_broadcasts_do_not_leak_across_iterations(spark, monkeypatch):
    """Iterations must avoid broadcast joins because their broadcast tables cannot be released."""
    stage = word_classes.stage
    broadcast = SparkContext.broadcast
    destroy = Broadcast.destroy
    plans, broadcast_deltas = [], []

    def stage_spy(df, name):
        if name == "word-classes":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, name)

    monkeypatch.setattr(word_classes, "stage", stage_spy)
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: broadcast_deltas.append(1) or broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda *args: broadcast_deltas.append(-1) or destroy(*args),
    )
    fit_word_classes(spark)
    assert len(plans) > 2
    assert sum("BroadcastExchange" in plan for plan in plans) == 0
    assert (np.cumsum(broadcast_deltas).max(), sum(broadcast_deltas)) == (2, 0)


def test_sharded_class_bigram_counts_are_exact_with_broadcast_or_join(
    spark, monkeypatch
):
    monkeypatch.setattr(word_classes, "_WORDS_PER_BLOCK", 8)
    monkeypatch.setattr(word_classes, "_TOKENS_PER_SHARD", 200)
    classes, class_bigrams = fit_word_classes(spark)
    token_classes = np.array(
        [classes[key] for text in TEXTS for key in [*hash_words(text), 0]]
    )
    expected = np.zeros((NUM_CLASSES, NUM_CLASSES))
    np.add.at(expected, (np.roll(token_classes, 1), token_classes), 1)
    assert class_bigrams == expected.tolist()
    with configured(spark, FORCE_SKEW_HANDLING_CONF):
        assert fit_word_classes(spark) == (classes, class_bigrams)


@pytest.mark.parametrize("seed", range(5))
def test_move_filter_has_no_false_negatives(seed):
    rng = np.random.default_rng(seed)
    bigrams = np.zeros((300, 300))
    tokens = rng.zipf(1.3, 1500) % 300
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    classes = np.append(0, rng.integers(1, 6, 299))
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    successors = off_diagonal @ np.eye(6)[classes]
    predecessors = off_diagonal.T @ np.eye(6)[classes]
    contexts = np.column_stack([successors, predecessors, bigrams.diagonal()])
    class_bigrams = exchange.count_class_bigrams(bigrams, classes, 6)
    has_gain = exchange.find_best_moves(contexts, classes, class_bigrams)[1] > 1e-9
    move_filter = exchange.MoveFilter(class_bigrams)
    for word in np.flatnonzero(has_gain):
        assert move_filter.may_gain(
            contexts[[word]].astype(np.float32), classes[[word]]
        ).all()
    singletons = has_gain & (bigrams.sum(axis=1) == 1)
    assert singletons.any()
    assert move_filter.may_gain_once(
        successors[singletons].argmax(axis=1),
        predecessors[singletons].argmax(axis=1),
        classes[singletons],
    ).all()


def test_count_rows_pack_losslessly_into_smallest_dtype():
    counts = np.array(
        [
            [0] * 100,
            *([max_count] + [1] * 99 for max_count in (255, 256, 1 << 16, 1 << 40)),
        ]
    )
    packed = class_lm._pack_count_rows(dict(enumerate(counts)))
    accumulated = np.zeros_like(counts)
    class_lm._accumulate_count_rows(accumulated, packed)
    assert accumulated.tolist() == counts.tolist()
    assert [len(row) for row in packed["counts"].to_pylist()] == [100, 200, 400, 800]


@pytest.mark.parametrize("part", [slice(None), slice(1, 4), slice(0)])
def test_word_list_hashes_and_suffixes_match_tokenised_text(part):
    words = Words.of(pa.array(["A naïve \0 Incomprehensibilities of eightish"]))
    from_list = Words.listed(words.spelled()[part])
    assert from_list.spelled() == words.spelled()[part]
    assert from_list.hashes().tolist() == words.hashes()[part].tolist()
    assert from_list.tails(3).tolist() == words.tails(3)[part].tolist()
