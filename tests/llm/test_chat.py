"""Tests for template compilation, constant folding, sandboxing and round-tripping of formatted conversations.

All conversations are synthetic.
"""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candleworks.llm import chat
from candleworks.llm.chat import INSTRUCT, ChatFormat
from candleworks.llm.tables import TABLE_SCHEMAS
from candleworks.llm.template_syntax import Constant, Name, Print, TemplateError
from candleworks.llm.templates import ListSlice, Template
from tests.llm import corpora
from tests.support import collect_sorted_rows, table

TEXT_FRAGMENTS = [*INSTRUCT.control.values(), "\\", "<", "[", "/s>", "INST]", "\n", "é"]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@pytest.mark.parametrize(
    "source, expected",
    [
        ("a {{- ' b ' | trim | upper -}} \n c {# note #}", "aBc "),
        (
            "{{ 1 + 7 % 4 - 2 }} {{ 'n' ~ 1 }} {{ items[-1] }}{{ items[9] }}{{ missing.key }}",
            "2 n1 y",
        ),
        ("{{ '}}' }}{{ \"it's\\n\" }}{{ missing | default('d') }}", "}}it's\nd"),
        (
            "{% for item in items %}{{ loop.index }}{{ item }}{{ ',' if not loop.last }}{% endfor %}",
            "1x,2y",
        ),
        (
            "{% if 'z' in items %}z{% elif items | length > 1 and true %}two{% else %}other{% endif %}",
            "two",
        ),
        (
            "{% set n = 1 %}{% for i in [1, 2] %}{% set n = n + i %}{{ n }}{% endfor %}{{ n }}",
            "231",
        ),
        ("{{ items.__class__ }}{{ ''.join }}{{ items['append'] }}", ""),
    ],
)
def test_templates_render(source, expected):
    assert Template(source).render(items=["x", "y"]).text == expected


@pytest.mark.parametrize(
    "source",
    [
        "{{ open('file') }}",
        "{{ items | attr('pop') }}",
        "{% include 'other' %}",
        "{% if items %}",
        "{% endfor %}",
        "{{ items",
        "{{ }}",
        "{{ '%9s' % 1 }}",
        "{{ items + 1 }}",
        "{% set fixed = 2 %}",
        "{% generation %}{% generation %}{% endgeneration %}{% endgeneration %}",
    ],
)
def test_rejects_invalid_templates(source):
    with pytest.raises(TemplateError):
        Template(source, {"fixed": 1}).render(items=[])


def test_folds_constants_and_eliminates_dead_branches():
    source = (
        "<{{ tag | upper ~ (1 + 1) }}{% if quiet and x %}?{% else %}>{% endif %}{{ x }}"
    )
    template = Template(source, {"tag": "h", "quiet": 0})
    assert template.tree == (Print(Constant("<H2>")), Print(Name("x")))


def test_chunked_rendering_matches_full_rendering():
    template = Template(
        "({% for m in all %}{{ loop.index }}/{{ loop.length }}{% generation %}{{ m }}{% endgeneration %}{% endfor %})"
    )
    parts = [
        template.render(all=ListSlice(list(items), offset, 4))
        for items, offset in (("a", 0), ("bc", 1), ("d", 3))
    ]
    assert (
        "".join(part.text for part in parts)
        == template.render(all=list("abcd")).text
        == "(1/4a2/4b3/4c4/4d)"
    )
    assert parts[1].generated == [(3, 4), (7, 8)]
    assert template.streams("all") and not Template(
        "{{ all[0] }}{% for m in all %}{% endfor %}"
    ).streams("all")


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | TEXT_STRATEGY,
            TEXT_STRATEGY,
        )
    )
)
def test_arbitrary_turns_round_trip(turns):
    rendered = INSTRUCT.template.render(
        messages=[{"role": role, "content": text} for role, text in turns]
    )
    assert chat.parse_instruct_turns(rendered.text) == turns
    loss_texts = [
        chat.unescape(rendered.text[start:end]) for start, end in rendered.generated
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant" and text]


def test_splits_long_conversations_and_preserves_edge_case_rows(spark, split):
    long_rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"😀</s>{turn}")
        for turn in range(300)
    ]
    edge_rows = [
        (2, 0, None, "x" * 5000),
        (2, 1, "assistant", None),
        (2, 2, "user", "a"),
        (2, 2, "user", "a"),
    ]
    edge_rows += [
        (2, 2, "user", "b"),
        (2, None, "assistant", "last"),
        (None, 5, "assistant", "\\"),
    ]
    turns = corpora.with_conflicting_columns(
        table(spark, TABLE_SCHEMAS["conversations"], (long_rows + edge_rows)[::-1])
    )
    parts = chat.format_conversations(turns, part_bytes=1000)
    assert parts.where("conv_id = 1").count() > 20

    expected = []
    for conv_id in (None, 1, 2):
        messages = [
            (role or "", text or "")
            for row_conv_id, _, role, text in long_rows + edge_rows
            if row_conv_id == conv_id
        ]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        rendered = INSTRUCT.template.render(
            messages=[{"role": role, "content": text} for role, text in messages]
        )
        expected.append(
            (
                conv_id,
                len(messages),
                digests[0],
                len(loss_text),
                digests[1],
                rendered.length,
            )
        )
    assert collect_sorted_rows(chat.audit_conversations(parts)) == expected
    assert (
        chat.audit_conversations(chat.format_conversations(turns.limit(0))).count() == 0
    )


def test_non_streamable_template_renders_in_one_part(spark):
    source = "{{ messages | length }}{% generation %}{{ messages[-1].content | escape }}{% endgeneration %}"
    turns = table(
        spark,
        TABLE_SCHEMAS["conversations"],
        [(1, 0, "user", "q"), (1, 1, "assistant", "###")],
    )
    formatted = chat.format_conversations(
        turns, ChatFormat(source, {"end": "##"}), part_bytes=1
    )
    assert collect_sorted_rows(formatted) == [
        (1, 0, "2#\\#\\#", [{"start": 1, "end": 6}])
    ]
