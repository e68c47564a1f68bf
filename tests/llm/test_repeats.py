"""Tests for suffix array construction and repeated-span removal against a sliding-window reference."""

import hashlib
import os
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candleworks.llm import cores, queries
from candleworks.llm.repeats import RouteLimits, remove_repeats, find_repeated_spans
from candleworks.llm.suffix_array import permuted_lcp_array, suffix_array
from candleworks.llm.tables import read_table
from tests.llm import corpora
from tests.support import collect_sorted_rows, table


def compute_reference_repeats(
    texts: list[str | None], window: int
) -> list[tuple[int, list[dict], bytes]]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        results.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, is_repeat in zip(data, mask) if not is_repeat),
            )
        )
    return results


def generate_texts_with_repeats() -> list[str | None]:
    """Generate exact duplicates, near-duplicates, a passage in many contexts and periodic text.

    Also includes two fragments that would only form a repeat if joined across a document boundary.
    """
    rng = random.Random(2)
    original = corpora.words(rng, 900)
    passage = corpora.words(rng, 14)
    boundary_text = " ".join(corpora.words(rng, 40))
    word_lists = [
        corpora.apply_random_edits(rng, original, edits) for edits in (0, 0, 3, 30, 200)
    ]
    word_lists += [
        corpora.words(rng, rng.randrange(9), 3) + passage + corpora.words(rng, 9, 3)
        for _ in range(120)
    ]
    word_lists += [
        corpora.words(rng, 12) * 9,
        ["ab"] * 3000,
        ["once"] * 23,
        corpora.words(rng, 12_000),
        *[passage] * 40,
    ]
    texts = [
        *map(" ".join, word_lists),
        *corpora.EDGE_CASE_TEXTS,
        *corpora.EDGE_CASE_TEXTS,
        "y" * 99,
        "y" * 100,
        "y" * 101,
    ]
    texts += [f"{i:03d}{boundary_text[130:270]}{i:03d}" for i in range(100)]
    rng.shuffle(texts)
    return [*texts, boundary_text[:60], boundary_text[60:120], boundary_text]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(b"ab\0\xff"), max_size=80).map(bytes)
    | st.binary(max_size=80),
    st.integers(1, 4),
)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repetitions):
    data = pattern * repetitions
    suffixes = suffix_array(data)
    assert suffixes.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    sorted_suffixes = [data[start:] for start in suffixes]
    expected = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert permuted_lcp_array(data, suffixes)[suffixes].tolist() == expected


@pytest.mark.parametrize("stride", [None, 8, 1])
def test_runs_cover_each_window_once_and_equal_windows_share_key(stride):
    texts = generate_texts_with_repeats()
    encoded = [(text or "").encode() for text in texts]
    keys_by_window, positions = defaultdict(set), []
    for key, doc_id, run_start, count in zip(
        *cores.compute_keyed_runs(pa.array(texts), 100, stride)
    ):
        for start in range(run_start, run_start + count):
            keys_by_window[encoded[doc_id][start : start + 100]].add(key)
            positions.append((doc_id, start))
    assert positions == [
        (doc_id, start)
        for doc_id, data in enumerate(encoded)
        for start in range(len(data) - 99)
    ]
    assert {len(keys) for keys in keys_by_window.values()} == {1}


@pytest.mark.parametrize(
    "window, limits",
    [(100, RouteLimits()), (100, RouteLimits(1, 32)), (17, RouteLimits(4, 8))],
)
def test_repeated_spans_match_brute_force(spark, window, limits):
    texts = generate_texts_with_repeats()
    docs_df = corpora.with_conflicting_columns(corpora.documents(spark, texts))
    assert collect_sorted_rows(
        find_repeated_spans(docs_df, window, limits)
    ) == compute_reference_repeats(texts, window)


def test_suffix_array_dedup_returns_stats_and_hash_of_remaining_text(spark, sample_dir):
    texts = [
        text
        for _, text in collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for (doc_id, spans, deduped), size in zip(
            compute_reference_repeats(texts, 100),
            (len(text.encode()) for text in texts),
        )
    ]
    assert (
        collect_sorted_rows(queries.suffix_array_dedup(spark, sample_dir)) == expected
    )


def test_remove_repeats_preserves_valid_utf8_and_other_columns(spark):
    passage = "".join(f"{i:03d} " for i in range(25))
    rows = [
        (1, f"{passage}é"),
        (2, f"<{passage}è>"),
        (3, passage),
        (4, None),
        (5, ""),
        (5, ""),
        (None, "no id"),
    ]
    deduped_df = remove_repeats(
        corpora.with_conflicting_columns(
            table(spark, "doc_id bigint, text string", rows)
        )
    )
    assert deduped_df.columns == ["doc_id", "text", *corpora.CONFLICTING_COLUMNS]
    expected = [(1, f"{passage}é"), (2, "<>"), (4, None), (5, "")]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "cut", "rest") == [
        (*row, "mine", "mine") for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_repeated_spans(corpora.documents(spark, []))) == []
