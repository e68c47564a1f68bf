"""Tests that Wu-Manber search and contamination detection match a brute-force sliding-window search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candleworks.llm import queries, queries_sql
from candleworks.llm.decontamination import (
    GROUP_BYTES,
    drop_contaminated,
    find_contamination,
)
from candleworks.llm.wu_manber import WuManber
from tests.llm import corpora
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

ITEM_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def compute_reference_contamination(
    texts: list[str | None], items: list[tuple[int | None, str | None]]
) -> list[tuple]:
    results = []
    for doc_id, text in enumerate(texts):
        words, matched_positions, matched_item_ids = (
            corpora.split_words(text, WORD_PATTERN),
            set(),
            set(),
        )
        for item_id, item_text in items:
            item_words = corpora.split_words(item_text, WORD_PATTERN)
            ngram_size = min(len(item_words), 10)
            ngrams = [
                item_words[start : start + ngram_size]
                for start in range(len(item_words) - ngram_size + 1)
                if item_words
            ]
            for start in (
                start
                for start in range(len(words))
                if words[start : start + ngram_size] in ngrams
            ):
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add("" if item_id is None else str(item_id))
        results.append(
            (doc_id, len(words), sorted(matched_positions), sorted(matched_item_ids))
        )
    return results


@settings(deadline=None)
@given(
    st.integers(1, 11), st.integers(2, 6), st.integers(0, 700), st.integers(0, 2**32)
)
def test_wu_manber_finds_all_occurrences(pattern_len, alphabet_size, text_len, seed):
    rng = np.random.default_rng(seed)
    text = rng.integers(alphabet_size, size=text_len)
    substrings = [
        text[start : start + pattern_len]
        for start in range(0, text_len - pattern_len + 1, 61)
    ]
    patterns = np.unique(
        [*substrings, *rng.integers(alphabet_size, size=(5, pattern_len))], axis=0
    )
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    windows = (
        (start, tuple(text[start : start + pattern_len])) for start in range(text_len)
    )
    expected = [
        (start, pattern_ids[window])
        for start, window in windows
        if window in pattern_ids
    ]
    assert sorted(zip(*WuManber(patterns).find(text))) == expected


@pytest.mark.parametrize("group_bytes", [GROUP_BYTES, 700])
def test_contamination_matches_brute_force(spark, group_bytes):
    rng = random.Random(3)
    long_items = [corpora.words(rng, count) for count in (9, 10, 11, 30, 30)]
    items = [
        *((8 + i, " ".join(item)) for i, item in enumerate(long_items)),
        (100, " ".join(long_items[3][5:20])),
    ]
    items += [
        (1, "one, two!"),
        (1, "one, two!"),
        (2, None),
        (3, "..."),
        (None, "É"),
        (4, "la " * 12),
    ]
    excerpts = [
        item[start : start + count]
        for item in long_items
        for start in (0, 1, 7)
        for count in (9, 10, 25)
    ]
    texts = [
        rng.choice([" ", "_", ",\n"])
        .join(corpora.words(rng, 3) + excerpt)
        .replace("w", "W")
        for excerpt in excerpts
    ]
    texts += [
        *corpora.EDGE_CASE_TEXTS,
        "la " * 400,
        " ".join(long_items[1][:5]),
        " ".join(long_items[1][5:]),
    ]
    documents = table(
        spark,
        "doc_id bigint, text string, n_words string",
        [(*row, "mine") for row in enumerate(texts)],
    )
    result = find_contamination(
        documents.coalesce(1), table(spark, ITEM_SCHEMA, items), group_bytes=group_bytes
    )
    assert result.columns == ["doc_id", "text", "n_words", "hit_words", "item_ids"]
    assert collect_sorted_rows(result.drop("text")) == compute_reference_contamination(
        texts, items
    )


def test_preserves_clean_rows_without_shuffle(spark):
    rows = [(1, "a B c"), (1, "a B c"), (2, "a c"), (2, "a c"), (None, None)]
    documents = corpora.with_conflicting_columns(
        table(spark, "doc_id bigint, text string", rows)
    )
    filtered = drop_contaminated(documents, table(spark, ITEM_SCHEMA, [(0, "b c")]))
    assert filtered.columns == documents.columns
    assert collect_sorted_rows(filtered, "doc_id", "text") == [
        (None, None),
        (2, "a c"),
        (2, "a c"),
    ]
    assert "Exchange" not in get_physical_plan(filtered)
    assert drop_contaminated(documents, table(spark, ITEM_SCHEMA, [])).count() == len(
        rows
    )
    assert (
        drop_contaminated(
            documents.limit(0), table(spark, ITEM_SCHEMA, [(0, "b")])
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = corpora.run_sql(queries_sql.BENCHMARK_CONTAMINATION, sample_dir)
    assert_same_table(queries.benchmark_contamination(spark, sample_dir), expected)
