"""Tests for highest-quotient apportionment and for sampling each source to its target size."""

import heapq
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from candleworks.llm import mixing, queries
from tests.llm import corpora
from tests.support import get_physical_plan, collect_sorted_rows, table

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def compute_reference_apportionment(votes: list[int], seats: int) -> Counter:
    priorities = (
        ((2 * seat + 1) / count, party)
        for party, count in enumerate(votes)
        if count
        for seat in range(seats)
    )
    return Counter(party for _, party in heapq.nsmallest(seats, priorities))


def test_apportionment_matches_sequential_allocation(spark, split):
    rng = random.Random(10)
    cases = [
        ([53_000, 24_000, 23_000], 7),
        ([5, 5, 5], 4),
        ([1, 0], 3),
        ([7, 2], 0),
        ([1] * 40 + [900], 30),
    ]
    cases += [
        (
            [rng.randrange(1, 10**6) for _ in range(rng.randint(1, 30))],
            rng.randrange(500),
        )
        for _ in range(20)
    ]
    rows = [
        (case_id, party, count / sum(votes), seats, len(votes))
        for case_id, (votes, seats) in enumerate(cases)
        for party, count in enumerate(votes)
    ]
    parties_df = table(
        spark, "house int, party int, share double, size int, rivals int", rows
    )
    allocation_df = mixing.apportion(
        parties_df, "house", "party", col("size"), col("rivals")
    ).where("seats > 0")
    expected = [
        (case_id, *entry)
        for case_id, case in enumerate(cases)
        for entry in sorted(compute_reference_apportionment(*case).items())
    ]
    assert collect_sorted_rows(allocation_df) == expected


def test_redistributes_excess_from_capped_sources(spark):
    """With 15,000 words split 3:1:2:3:1, B, the null source and é hit their caps in that order; c has no words."""
    sizes = {
        "B": [100] * 5,
        "a": [50] * 120,
        "c": [0, 0],
        "é": [300] * 10,
        None: [10] * 50,
    }
    texts = [
        (" w\n" * size or None, source)
        for source, doc_sizes in sizes.items()
        for size in doc_sizes
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    docs_df = corpora.with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [*rows, rows[0], (None, "no id", "a")])
    )
    weights_df = mixing.assign_cyclic_weights(docs_df, (3, 1, 2))
    assert collect_sorted_rows(weights_df) == [
        (None, 1),
        ("B", 3),
        ("a", 1),
        ("c", 2),
        ("é", 3),
    ]

    plan = collect_sorted_rows(
        mixing.plan_mix(docs_df, weights_df, block_words=4, shard_documents=16)
    )
    assert plan == collect_sorted_rows(
        mixing.plan_mix(
            docs_df.repartition(5), weights_df, block_words=4, shard_documents=16
        )
    )
    for source, target in {"B": 1000, "a": 7000, "c": 0, "é": 6000, None: 1000}.items():
        source_plan = [
            plan_row
            for plan_row, row in zip(plan, rows, strict=True)
            if row[2] == source
        ]
        assert [row[1:4] for row in source_plan] == [
            (size, sum(sizes[source]), target) for size in sizes[source]
        ]
        assert sum(row[4] for row in source_plan) == target
    assert all(size <= sampled <= 2 * size for _, size, _, _, sampled in plan)


def test_upsampling_repeats_documents_and_truncates_last_copy(spark):
    docs_df = table(
        spark,
        f"{DOCUMENT_SCHEMA}, epoch string",
        [(1, " a\tb  c ", "s", "mine"), (2, "d", "s", "mine")],
    )
    plan_df = table(
        spark, "doc_id bigint, size bigint, taken bigint", [(1, 3, 5), (2, 1, 0)]
    )
    assert collect_sorted_rows(mixing.apply_mix_plan(docs_df, plan_df)) == [
        (1, " a\tb", "s", 1, 2),
        (1, " a\tb  c ", "s", 0, 3),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_samples_nothing_when_corpus_has_no_words(spark, rows):
    docs_df = table(spark, DOCUMENT_SCHEMA, rows)
    assert collect_sorted_rows(
        mixing.plan_mix(docs_df, mixing.assign_cyclic_weights(docs_df, [1]))
    ) == [(1, 0, 0, 0, 0)] * len(rows)


def test_source_mix_meets_targets_without_python_udfs(spark, sample_dir):
    plan_df = queries.source_mix(spark, sample_dir)
    sources = collect_sorted_rows(
        plan_df.groupBy("source_size", "target").agg(F.sum("size"), F.sum("taken"))
    )
    assert sum(row[1] for row in sources) == pytest.approx(
        1.5 * sum(row[0] for row in sources)
    )
    assert all(
        source_size == size and abs(sampled - target) <= 32
        for source_size, target, size, sampled in sources
    )
    assert not any(
        name in get_physical_plan(plan_df) for name in ("Python", "Arrow", "Pandas")
    )
