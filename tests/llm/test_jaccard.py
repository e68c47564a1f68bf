"""Tests that the parity-sketch similarity join finds exactly the same clusters as brute force."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candleworks.llm import jaccard, parity_sketch, queries, queries_sql
from candleworks.llm.jaccard import drop_near_duplicates, find_near_duplicate_clusters
from candleworks.llm.tasks import lengths_to_offsets
from candleworks.llm.words import Words, mix64
from tests.llm import corpora
from tests.support import assert_same_table, collect_sorted_rows, table


def compute_reference_duplicates(
    texts: list[str | None], size: int = 5, threshold: str = "0.75"
) -> list[tuple[int, int, int]]:
    tokenised = map(corpora.split_words, texts)
    shingle_sets = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in tokenised
    ]
    min_similarity = Fraction(threshold)
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if not left.isdisjoint(right)
        and len(left & right) >= min_similarity * len(left | right)
    ]
    components = corpora.find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingles), components[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate near-duplicates on both sides of the similarity threshold and the size band boundaries.

    Also includes a transitive chain, a dense cluster and documents that share a passage.
    """
    rng = random.Random(1)
    word_lists = []
    for length in (1, 4, 5, 7, 12, 30, 66, 70, 255, 265, 1030):
        original = corpora.words(rng, length)
        word_lists += [
            corpora.apply_random_edits(rng, original, edits * (length // 80 + 1))
            for edits in (0, 0, 1, 2, 2, 3)
        ]
    chain = corpora.words(rng, 400)
    word_lists += [chain[start : start + 100] for start in range(0, 300, 12)]
    cluster_base = corpora.words(rng, 80)
    passage = corpora.words(rng, 60)
    word_lists += [
        corpora.apply_random_edits(rng, cluster_base, rng.randrange(5))
        for _ in range(90)
    ]
    with_passage = [
        passage + corpora.words(rng, rng.randrange(12, 25)) for _ in range(40)
    ]
    word_lists += [
        *with_passage,
        *(corpora.apply_random_edits(rng, text, 1) for text in with_passage),
    ]
    texts = [
        *map(" ".join, word_lists),
        *corpora.EDGE_CASE_TEXTS,
        *corpora.EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size, threshold", [(5, "0.75"), (2, "0.5")])
def test_clusters_match_brute_force(spark, size, threshold):
    texts = generate_near_duplicate_texts()
    docs_df = corpora.with_conflicting_columns(corpora.documents(spark, texts))
    assert collect_sorted_rows(
        find_near_duplicate_clusters(docs_df, size, float(threshold))
    ) == compute_reference_duplicates(texts, size, threshold)


def test_small_chunks_and_salted_joins_do_not_change_clusters(spark, split):
    texts = generate_near_duplicate_texts()
    assert collect_sorted_rows(
        find_near_duplicate_clusters(corpora.documents(spark, texts), chunk_bytes=9000)
    ) == compute_reference_duplicates(texts)


def test_templated_pages_are_only_compared_with_viable_candidates(spark, monkeypatch):
    rng = random.Random(13)
    template = corpora.words(rng, 84)
    texts = [
        " ".join(template + corpora.words(rng, num_unique, 10**6))
        for num_unique in [20, 32] * 150 + [6]
    ]
    tile_dfs, open_tiles = [], jaccard._open_tiles
    monkeypatch.setattr(
        jaccard,
        "_open_tiles",
        lambda *args: tile_dfs.append(open_tiles(*args)) or tile_dfs[0],
    )
    assert collect_sorted_rows(
        find_near_duplicate_clusters(
            corpora.documents(spark, texts), chunk_bytes=40_000
        )
    ) == compute_reference_duplicates(texts)
    assert (
        tile_dfs[0]
        .where("doc_id < 300")
        .groupBy("pivot", "doc_id")
        .count()
        .where("count > 1")
        .isEmpty()
    )


def test_jaccard_join_matches_reference_sql(spark, sample_dir):
    assert_same_table(
        queries.jaccard_join(spark, sample_dir),
        corpora.run_sql(queries_sql.JACCARD_JOIN, sample_dir),
    )


def test_dedup_threshold_is_inclusive_and_keeps_smallest_id(spark):
    rows = [
        (7, "a b c d e f g h"),
        (3, "A B C D E F G"),
        (9, "a b c d e f"),
        (None, "a b c d e f g"),
        (7, None),
    ]
    deduped_df = drop_near_duplicates(
        corpora.with_conflicting_columns(table(spark, "doc_id int, text string", rows))
    )
    assert deduped_df.columns == ["doc_id", "text", *corpora.CONFLICTING_COLUMNS]
    assert collect_sorted_rows(deduped_df, "doc_id") == [(None,), (3,), (9,)]


def test_duplicate_rows_count_once_and_empty_input_returns_no_rows(spark):
    docs_df = table(
        spark,
        "doc_id bigint, text string",
        [(1, "a b"), (1, "a b"), (2, "a b"), (None, "a b")],
    )
    assert collect_sorted_rows(find_near_duplicate_clusters(docs_df)) == [
        (1, 1, 1),
        (2, 1, 1),
    ]
    assert collect_sorted_rows(find_near_duplicate_clusters(docs_df.limit(0))) == []


@settings(deadline=None, max_examples=200)
@given(
    st.integers(1, 400),
    st.integers(0, 60),
    st.integers(0, 60),
    st.integers(0, 2**32),
    st.integers(0, 58),
)
def test_similar_sets_share_signatures_and_sketch_distance_is_lower_bound(
    shared, left_only, right_only, seed, shift
):
    """Right-shifting the hashes concentrates the elements in a few blocks."""
    hashes = (
        mix64(np.arange(seed, seed + shared + left_only + right_only, dtype=np.uint64))
        >> shift
    )
    sets = [np.unique(hashes[: shared + left_only]), np.unique(hashes[left_only:])]
    elements = np.concatenate(sets)
    offsets = lengths_to_offsets([len(members) for members in sets])
    similarity = parity_sketch.Similarity.of(0.75)
    distance = len(np.setxor1d(*sets))

    sketches = parity_sketch.fold_sketches(elements, offsets, words=3)
    assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= distance

    bands = parity_sketch.compute_signatures(
        elements, offsets, (elements % 3).astype(np.int64), similarity
    )
    signatures = [
        {key for band in bands for key in band.keys[band.set_numbers == set_id]}
        for set_id in (0, 1)
    ]
    spare_blocks = min(map(len, sets)) // parity_sketch.ELEMENTS_PER_SPARE_BLOCK
    assert len(
        signatures[0] & signatures[1]
    ) > spare_blocks or distance > similarity.allowance(*np.diff(offsets))


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbé\0 \n\x1c", max_size=40)))
def test_tokens_and_hashes_match_regex_tokeniser(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [corpora.split_words(text) for text in texts]
    tokens = [word.decode() for word in words.spelled().to_pylist()]
    assert (tokens, words.counts.tolist()) == (
        sum(expected, []),
        [len(doc_tokens) for doc_tokens in expected],
    )
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )
