"""Tests for the class-based language model: exact counts, normalization and word clustering on a synthetic grammar."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from candleworks.llm import class_lm, exchange, queries
from candleworks.llm.tables import read_table
from tests.llm import corpora
from tests.support import collect_sorted_rows

COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score")


def compute_reference_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in [*corpora.split_words(text), " end"]
    )
    tokenized = [[*corpora.split_words(text), " end"] for text in texts]
    smoothed_total = counts.total() + len(counts) + 1
    base_scores = (
        sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        for tokens in tokenized
    )
    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(base_score),
        )
        for doc_id, (tokens, base_score) in enumerate(zip(tokenized, base_scores))
    ]


def generate_sentences(rng: random.Random, count: int) -> list[str]:
    """Generate sentences that cycle through three word classes in a fixed order."""
    classes = [
        [template.format(i) for i in range(25)]
        for template in ("a{}ish", "N{}dom", "v{}ing")
    ]
    return [
        " ".join(rng.choice(classes[pos % 3]) for pos in range(3 * rng.randint(1, 9)))
        for _ in range(count)
    ]


def test_exchange_recovers_true_classes_and_reaches_local_optimum():
    rng = np.random.default_rng(8)
    true_classes = np.append(0, np.arange(30) // 10 + 1)
    bigrams = rng.poisson(
        np.where(true_classes[:, None] == true_classes, 50, 3)
    ).astype(float)
    bigrams += bigrams.T
    classes = exchange.cluster_units(bigrams, 4)
    assert len(set(zip(true_classes, classes))) == len(set(classes)) == 4
    candidates = (
        np.where(np.arange(31) == unit, target, classes)
        for unit in range(1, 31)
        for target in (1, 2, 3)
    )
    best_score = max(
        exchange.log_likelihood(bigrams, candidate, 4) for candidate in candidates
    )
    assert best_score == exchange.log_likelihood(bigrams, classes, 4)


def test_best_moves_match_brute_force():
    rng = np.random.default_rng(3)
    bigrams = np.zeros((40, 40))
    tokens = rng.zipf(1.3, 600) % 40
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    classes = np.append(0, rng.integers(1, 5, 39))
    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    contexts = np.column_stack(
        [
            off_diagonal @ np.eye(5)[classes],
            off_diagonal.T @ np.eye(5)[classes],
            bigrams.diagonal(),
        ]
    )
    best_classes, gains = exchange.find_best_moves(
        contexts, classes, exchange.count_class_bigrams(bigrams, classes, 5)
    )
    assert (best_classes[0], gains[0]) == (0, 0)
    for word in range(1, 40):
        scores = [
            exchange.log_likelihood(
                bigrams, np.where(np.arange(40) == word, target, classes), 5
            )
            for target in range(5)
        ]
        assert scores[best_classes[word]] == pytest.approx(max(scores[1:]))
        assert gains[word] == pytest.approx(
            max(scores[1:]) - scores[classes[word]], abs=1e-8
        )


def test_distinguishes_rare_words_with_same_suffix_by_context(spark):
    """In this synthetic language, two articles take disjoint sets of nouns, and all nouns share a suffix."""
    grammatical = [f"{('la', 'el')[i % 2]} n{i}ion" for i in range(60)]
    ungrammatical = [f"{('el', 'la')[i % 2]} n{i}ion" for i in range(60)]
    model = class_lm.train(
        corpora.documents(spark, grammatical * 20),
        classes=5,
        frequent_words=2,
        endings=1,
        head_words=2,
    )
    scored = class_lm.score(
        corpora.documents(spark, grammatical + ungrammatical), model
    )
    scores = np.array(
        [score for _, score in collect_sorted_rows(scored, "doc_id", "score")]
    )
    assert (scores[:60] > scores[60:] + 1).all()


def test_scores_depend_on_word_order_but_not_head_vocab_size(spark):
    rng = random.Random(9)
    train_texts = [*generate_sentences(rng, 1500), *corpora.EDGE_CASE_TEXTS]
    held_out = generate_sentences(rng, 20)
    texts = [
        *held_out,
        *(" ".join(text.split()[::-1]) for text in held_out),
        *corpora.EDGE_CASE_TEXTS,
        "never seen",
    ]
    documents = corpora.with_conflicting_columns(corpora.documents(spark, texts))
    corpus = corpora.documents(spark, train_texts)
    results = []
    for head_words in (40, 1000):
        model = class_lm.train(
            corpus, classes=6, frequent_words=30, endings=3, head_words=head_words
        )
        results.append(
            collect_sorted_rows(class_lm.score(documents, model), *COLUMNS, "score")
        )
        assert [row[:4] for row in results[-1]] == compute_reference_scores(
            train_texts, texts
        )
    base_scores, scores = np.array(results[0])[:, 3:].T
    assert scores == pytest.approx([row[4] for row in results[1]])
    assert (scores[:20] > base_scores[:20]).all() and (
        scores[20:40] < base_scores[20:40]
    ).all()


def test_sequence_probabilities_sum_to_one(spark):
    """With one known word and the unknown token, short texts can be enumerated and the rest form a geometric series."""
    model = class_lm.train(corpora.documents(spark, ["a a a", "a", ""]), classes=2)
    documents = corpora.documents(
        spark, ["", "a", "new", "a a", "a new", "new a", "new new"]
    )
    probs = [
        10**score
        for _, score in collect_sorted_rows(
            class_lm.score(documents, model), "doc_id", "score"
        )
    ]
    one_word_prob = sum(probs[1:3])
    two_word_prob = sum(probs[3:])
    assert probs[0] + one_word_prob / (
        1 - two_word_prob / one_word_prob
    ) == pytest.approx(1)


def test_empty_corpus_yields_empty_vocabulary(spark):
    empty_docs = corpora.documents(spark, [])
    model = class_lm.train(empty_docs)
    scored = class_lm.score(corpora.documents(spark, ["a b", None]), model)
    assert collect_sorted_rows(scored, *COLUMNS) == [(0, 3, 0, 0), (1, 1, 0, 0)]
    assert class_lm.score(empty_docs, model).count() == 0


def test_query_matches_reference_counts_and_beats_baseline_on_held_out_text(
    spark, sample_dir
):
    texts = [
        text
        for _, text in collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
    train_texts = [
        text
        for doc_id, text in enumerate(texts)
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    rows = collect_sorted_rows(
        queries.language_model_scores(spark, sample_dir),
        *COLUMNS,
        "score",
        "held_out",
        "train_tokens",
    )
    assert [row[:4] for row in rows] == compute_reference_scores(train_texts, texts)
    assert {row[6] for row in rows} == {sum(row[1] for row in rows if not row[5])}
    assert np.mean([row[4] > row[3] for row in rows if row[5]]) > 0.9
