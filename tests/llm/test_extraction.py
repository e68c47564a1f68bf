"""Tests for HTML block segmentation, exact CRF inference and article extraction from held-out pages.

All pages are synthetic, and some are deliberately malformed.
"""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from candleworks.llm import crf, extraction
from candleworks.llm.html_blocks import extract_leaf_blocks
from candleworks.llm.tables import read_table
from tests.support import collect_sorted_rows, table

HTML_FRAGMENTS = '< > </ <! <![ <!-- --> <p> <li> <td> </li> <b> </b> <svg> a p = " &# ; hidden'.split()


@pytest.mark.parametrize(
    "page, texts",
    [
        (None, []),
        ("plain\n text", ["plain text"]),
        ("<p>a<b>b</b>c<br>d &amp;lt; &#233;&nbsp;e</p>", ["abc d &lt; é e"]),
        (
            '<title>t</title><script>"</p>"</script><style>p{}</style><!-- <p>x --><p>a < b',
            ["a < b"],
        ),
        ("<div>a<p><b>b<p>c</p>d</div>e", ["a", "b", "c", "d", "e"]),
        ("<ul><li>a<ul><li>b<li>c</ul><li>d</ul></span></div>", ["a", "b", "c", "d"]),
        (
            '<p>a<span hidden>x</span><button>y</button>b</p><div style="display: none"><p>z</div>',
            ["ab"],
        ),
        ("<p hidden>x<p>a<svg><title>y</title><path/></svg>b", ["ab"]),
        ('<p title="a>b">c<a href=', ["c"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_splits_pages_into_visible_blocks(page, texts):
    assert [block.text for block in extract_leaf_blocks(page)] == texts


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    blocks = extract_leaf_blocks("".join(fragments))
    assert len(extraction.block_features(blocks)) == len(blocks)


def test_blocks_record_regions_and_link_chars():
    page = '<div class="has-sidebar"><article><p>a <a href="/">bc</a><div id="userComments"><p>d</div></article><nav>e'
    actual = [
        (block.element.regions, block.link_chars) for block in extract_leaf_blocks(page)
    ]
    assert actual == [(("article",), 2), (("article", "comments"), 0), (("menu",), 0)]


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=7)
    transitions = rng.normal(size=(2, 2))
    labellings = list(product((0, 1), repeat=7))
    scores = [
        emissions @ labels + sum(transitions[pair] for pair in pairwise((0, *labels)))
        for labels in labellings
    ]
    model = crf.Crf(
        {str(i): value for i, value in enumerate(emissions.tolist())},
        transitions.tolist(),
    )
    assert (
        tuple(model.decode([[str(i)] for i in range(7)]))
        == labellings[np.argmax(scores)]
    )

    marginals = crf.pair_marginals(
        np.append([1.0, 2.0], emissions), transitions, np.array([2, 0, 7])
    )
    assert marginals[2:, :, 1].sum(axis=1) == pytest.approx(
        np.exp(scores) @ labellings / np.exp(scores).sum()
    )


def test_crf_uses_learned_transitions_when_features_are_missing():
    sequences = [[["off"], [], ["off"], ["on"], [], ["on"], ["off"]]] * 20
    labels = [[0, 0, 0, 1, 1, 1, 0]] * 20
    assert (
        crf.fit(sequences, labels).decode([["on"], [], ["on"], ["off"], [], ["off"]])
        == [True] * 3 + [False] * 3
    )


def test_extracts_exact_article_text_from_held_out_pages(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "pages")
    model = extraction.train(extraction.label_by_markup(pages_df.where("page_id < 60")))
    held_out_df = pages_df.where("page_id >= 60").withColumn("text", lit("mine"))
    for page, text in collect_sorted_rows(
        extraction.extract_text(held_out_df, model), "html", "text"
    ):
        article = re.search(r"(?s)<article>(.*)</article>", page)[1]
        assert text == " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())

    edge_cases_df = table(
        spark,
        "html string",
        [(None,), (None,), ("",), ("<article>" + "<p>Word.</p>" * 30_000,)],
    )
    assert collect_sorted_rows(
        extraction.extract_text(edge_cases_df, model), "text"
    ) == [("",)] * 3 + [(" ".join(["Word."] * 30_000),)]


def test_model_without_training_data_extracts_nothing(spark):
    pages_df = table(
        spark, "html string, main_text string", [("<p>a</p>", None), (None, "")]
    )
    model = extraction.train(pages_df)
    assert collect_sorted_rows(extraction.extract_text(pages_df, model), "text") == [
        ("",),
        ("",),
    ]
    assert extraction.extract_text(pages_df.limit(0), model).count() == 0
