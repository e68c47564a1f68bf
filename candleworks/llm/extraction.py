"""Main text extraction for web pages: a conditional random field labels each leaf block as content or boilerplate."""

import re
from collections import Counter
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, struct

from candleworks.llm import crf
from candleworks.llm.crf import Crf
from candleworks.llm.html_blocks import (
    MAIN_REGIONS,
    Block,
    Element,
    extract_leaf_blocks,
)
from candleworks.llm.tables import bounded_sample
from candleworks.llm.tasks import make_text_udf

# Tags that structure body text. A block's container is its nearest ancestor that is not in this set.
_TEXT_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre table tbody td tfoot th thead"
    " tr ul".split()
)
_MAX_ANCESTORS = 8

# Phrases typical of notices, adverts, forms and comments. Only matched against short blocks.
_BOILERPLATE_PATTERN = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of|advertisement|sponsored|subscribe|sign up|log in"
    r"|share (?:this|on)|read more|leave a|comments|reply|posted by|wrote:|says:"
)
_SHORT_BLOCK_LENGTH = 200

_EXAMPLE_SCHEMA = "features array<array<string>>, labels array<boolean>"


def train(labelled_pages: DataFrame, sample_size: int = 1024, seed: int = 0) -> Crf:
    """Train a CRF on at most ``sample_size`` whole pages, using ``html`` and ``main_text`` (one block per line).

    Rows with a null ``main_text`` are ignored. A model trained on no pages extracts nothing.
    """
    pages = labelled_pages.where(isnotnull("main_text")).select(
        struct("html", "main_text").alias("page")
    )

    @arrow_udf(_EXAMPLE_SCHEMA)
    def build_examples(htmls: pa.Array, main_texts: pa.Array) -> pa.Array:
        features, labels = [], []
        for html, main_text in zip(htmls.to_pylist(), main_texts.to_pylist()):
            blocks, main_lines = extract_leaf_blocks(html), {
                " ".join(line.split()) for line in main_text.split("\n")
            }
            features.append(block_features(blocks))
            labels.append([block.text in main_lines for block in blocks])
        columns = pa.array(features, pa.list_(pa.list_(pa.string()))), pa.array(
            labels, pa.list_(pa.bool_())
        )
        return pa.StructArray.from_arrays(columns, ["features", "labels"])

    sample = bounded_sample(pages, "page", sample_size, seed)
    examples = (
        sample.select(build_examples("page.html", "page.main_text").alias("example"))
        .select("example.*")
        .toArrow()
    )
    return crf.fit(examples["features"].to_pylist(), examples["labels"].to_pylist())


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add a ``main_text`` column for :func:`train` from each page's article markup, or null if it has none."""
    return pages.withColumn(
        "main_text",
        make_text_udf(pages.sparkSession, _extract_marked_articles, "string")("html"),
    )


def extract_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Add a ``text`` column extracted from ``html``, replacing any existing column of that name.

    The main content blocks are joined with spaces in page order. The text is empty if the page is null or has none.
    """
    extract_udf = make_text_udf(
        pages.sparkSession, partial(_extract_main_texts, model=model), "string"
    )
    return pages.withColumn("text", extract_udf("html"))


def main_text(html: str | None, model: Crf) -> str:
    blocks = extract_leaf_blocks(html)
    return " ".join(
        block.text
        for block, is_main in zip(blocks, model.decode(block_features(blocks)))
        if is_main
    )


def block_features(blocks: Sequence[Block]) -> list[list[str]]:
    """Build each block's features from its ancestor tags and regions, its text, and its position in the page."""
    ancestor_chains = [_get_ancestors(block.element) for block in blocks]
    containers = [
        next(
            (element for element in ancestors if element.tag not in _TEXT_TAGS),
            ancestors[-1],
        )
        for ancestors in ancestor_chains
    ]
    content_chars: Counter[Element] = Counter()
    for block, container in zip(blocks, containers):
        content_chars[container] += (
            len(block.text) - block.link_chars
        ) * _has_no_boilerplate_ancestor(block)
    main_container = max(content_chars, key=content_chars.get, default=None)
    total_chars = max(content_chars.total(), 1)
    title_indices = [
        index
        for index, block in enumerate(blocks)
        if block.element.tag == "h1" and not block.link_chars
    ]
    title_index = max(
        title_indices,
        key=lambda index: _has_no_boilerplate_ancestor(blocks[index]),
        default=None,
    )
    declared_regions = {
        region
        for block in blocks
        if _has_no_boilerplate_ancestor(block)
        for region in block.element.regions
    }

    page_features = []
    for index, (block, ancestors, container) in enumerate(
        zip(blocks, ancestor_chains, containers)
    ):
        tag, regions = block.element.tag, block.element.regions
        features = [
            "bias",
            f"tag={tag}",
            f"path={'>'.join(regions[-2:])}",
            f"{tag} in {'>'.join(regions[-2:])}",
        ]
        features += dict.fromkeys(f"under={element.tag}" for element in ancestors[1:])
        features += [f"region={region}" for region in regions]
        features += [
            f"outside={region}"
            for region in MAIN_REGIONS
            if region in declared_regions and region not in regions
        ]
        features += _text_features(block)
        if not _has_no_boilerplate_ancestor(block):
            features.append("furniture")
        else:
            features.append(
                f"bulk={container is main_container},{main_container in ancestors},{container.parent is main_container.parent}"
            )
            features.append(
                f"share={4 * (len(block.text) - block.link_chars) // total_chars}"
            )
            if title_index is not None:
                features.append(
                    f"title={index >= title_index},{containers[title_index] in ancestors}"
                )
        page_features.append(features)
    return page_features


def _text_features(block: Block) -> list[str]:
    text = block.text
    link_feature = f"links={-(-3 * block.link_chars // len(text))}"
    features = [
        f"length={min(len(text).bit_length(), 10)}",
        link_feature,
        f"{link_feature} in {block.element.tag}",
    ]
    if text[-1] in ".!?":
        features.append("sentence")
    if len(text) <= _SHORT_BLOCK_LENGTH and _BOILERPLATE_PATTERN.search(text.lower()):
        features += ["phrase", f"phrase in {block.element.tag}"]
    return features


def _get_ancestors(element: Element) -> list[Element]:
    ancestors = [element]
    while ancestors[-1].parent and len(ancestors) <= _MAX_ANCESTORS:
        ancestors.append(ancestors[-1].parent)
    return ancestors


def _has_no_boilerplate_ancestor(block: Block) -> bool:
    """Return whether the block is outside all boilerplate regions."""
    return set(block.element.regions).issubset(MAIN_REGIONS)


def _extract_marked_articles(htmls: pa.Array) -> pa.Array:
    def extract_article(html: str | None) -> str | None:
        article_blocks = (
            block
            for block in extract_leaf_blocks(html)
            if "article" in block.element.regions
        )
        return (
            "\n".join(
                block.text
                for block in article_blocks
                if _has_no_boilerplate_ancestor(block)
            )
            or None
        )

    return pa.array([extract_article(html) for html in htmls.to_pylist()], pa.string())


def _extract_main_texts(htmls: pa.Array, model: Crf) -> pa.Array:
    return pa.array([main_text(html, model) for html in htmls.to_pylist()], pa.string())
