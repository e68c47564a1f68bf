"""Tests that each pipeline stage removes exactly the content injected for it into a synthetic corpus."""

import random
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from candleworks.llm.tables import TABLE_SCHEMAS, read_table, stage
from tests.llm import corpora
from tests.support import make_arrow_table, collect_sorted_rows


def write_corpus(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows_by_table.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def test_each_stage_removes_its_injected_content(spark, tmp_path):
    rng = random.Random(11)
    passage, question = (" ".join(corpora.words(rng, count)) for count in (60, 10))
    texts = {doc_id: " ".join(corpora.words(rng, 150)) for doc_id in range(400)}
    # The two nonsense words are placeholders for toxic language.
    texts |= {doc_id: f"grobnak {texts[doc_id]} snarfle" for doc_id in range(0, 400, 8)}
    texts |= {
        2: texts[1],
        3: f"{texts[1]} and more",
        9: None,
        10: "",
        11: f"{texts[11]} {question}",
    }
    texts |= {4: f"{texts[4]}.{passage}", 5: f"{texts[5]}!{passage}"}
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, rng.choice(["a", "b", None]), len(text or ""))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, None, int(doc_id % 8 == 0)) for doc_id in range(300)],
        benchmark=[(0, question)],
    )

    docs_df = corpora.with_conflicting_columns(read_table(spark, data_dir, "documents"))
    columns, expected = docs_df.columns, dict(texts)
    changes = [
        (range(0, 400, 8), {}),
        ((2, 3), {}),
        ((), {5: texts[5].removesuffix(passage)}),
        ((11,), {}),
    ]
    for (name, transform), (dropped_ids, trimmed_texts) in zip(
        corpus_pipeline.STAGES, changes
    ):
        docs_df = stage(transform(spark, docs_df, data_dir), name)
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        } | trimmed_texts
        assert docs_df.columns == columns
        assert collect_sorted_rows(docs_df, "doc_id", "text", "n_chars") == [
            (*row, len(row[1] or "")) for row in expected.items()
        ]

    mix = collect_sorted_rows(
        corpus_pipeline.mix_sources(spark, docs_df, data_dir), "text", "taken"
    )
    assert all(len(text.split()) == sampled for text, sampled in mix)
    remaining_words = sum(len((text or "").split()) for text in expected.values())
    assert abs(sum(sampled for _, sampled in mix) - 1.5 * remaining_words) < 100


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
