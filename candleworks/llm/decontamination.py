"""Detect benchmark contamination in documents by matching word n-grams with the Wu-Manber algorithm."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    flatten,
    floor,
    isnotnull,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from candleworks.llm.tasks import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    make_text_udf,
)
from candleworks.llm.words import PUNCTUATION, Words
from candleworks.llm.wu_manber import WuManber
from candleworks.operators.skew import lookup_join
from candleworks.operators.timeline import Timeline, total
from candleworks.storage import checkpoint

GROUP_BYTES = 4 << 20

_ITEM_OVERHEAD_BYTES = 32
_MATCHES_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


class _NgramMatcher:
    """Matches the n-grams of benchmark items. Words get unique ids from 1, so hash collisions cannot cause a match."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.of(items["text"].combine_chunks(), PUNCTUATION)
        self._vocabulary = pc.unique(words.spelled())
        self._item_ids = items["item_id"].to_pylist()
        token_ids = self._symbols(words)
        ngram_lengths = np.minimum(words.counts, window)
        # Search each pattern length separately; otherwise the shortest item would limit every skip distance.
        self._searches: list[tuple[WuManber, np.ndarray, np.ndarray]] = []
        for length in np.unique(ngram_lengths[ngram_lengths > 0]).tolist():
            item_indices = np.flatnonzero(ngram_lengths == length)
            ngrams_per_item = words.counts[item_indices] - length + 1
            ngrams = token_ids[
                concat_ranges(words.offsets[item_indices], ngrams_per_item)[:, None]
                + np.arange(length)
            ]
            patterns, pattern_ids, pattern_counts = np.unique(
                ngrams, axis=0, return_inverse=True, return_counts=True
            )
            items_by_pattern = np.repeat(item_indices, ngrams_per_item)[
                np.argsort(pattern_ids.ravel())
            ]
            self._searches.append(
                (
                    WuManber(patterns),
                    items_by_pattern,
                    lengths_to_offsets(pattern_counts),
                )
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts, PUNCTUATION)
        token_ids = self._symbols(words)
        is_hit = np.zeros(len(words.starts), bool)
        item_ids: dict[int, set[str]] = defaultdict(set)
        for matcher, items, offsets in self._searches:
            starts, pattern_ids = matcher.find(token_ids)
            text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
            in_bounds = starts + matcher.length <= words.offsets[text_indices + 1]
            is_hit[starts[in_bounds, None] + np.arange(matcher.length)] = True
            for text_index, pattern_id in set(
                zip(text_indices[in_bounds].tolist(), pattern_ids[in_bounds].tolist())
            ):
                item_ids[text_index].update(
                    self._item_ids[i]
                    for i in items[offsets[pattern_id] : offsets[pattern_id + 1]]
                )
        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, words.offsets)
        hit_positions = (
            hits - np.repeat(words.offsets[:-1], np.diff(hit_offsets))
        ).astype(np.int32)
        item_id_lists = pa.array(
            [sorted(item_ids.get(i, ())) for i in range(len(texts))],
            pa.list_(pa.string()),
        )
        columns = words.counts, list_array(hit_offsets, hit_positions), item_id_lists
        return pa.StructArray.from_arrays(columns, ["n_words", "hit_words", "item_ids"])

    def _symbols(self, words: Words) -> np.ndarray:
        return (
            pc.index_in(words.spelled(), self._vocabulary).fill_null(-1).to_numpy() + 1
        )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Annotate each document with ``n_words``, the matched positions ``hit_words`` and sorted matching ``item_ids``.

    Words are split on ASCII whitespace and punctuation, with A-Z lowercased. A word is a hit if it is part of a
    sequence matching ``window`` consecutive words of a benchmark item, or an entire item shorter than ``window``.

    Null document and item texts have no words. Item ids are cast to strings (empty if null) and deduplicated.
    Existing columns with the same names as the three output columns are replaced.

    Items are sent to the executors in groups of at most ``group_bytes`` plus one item. A benchmark that fits in one
    group requires one scan and no shuffle; each additional group requires another scan.
    """
    first_udf, *extra_udfs = _searches(benchmark_df, window, group_bytes)
    annotated_df = documents_df.select(
        struct("*").alias("row"), first_udf("text").alias("found")
    )
    result_cols = {
        name: col("found")[name] for name in ("n_words", "hit_words", "item_ids")
    }
    if extra_udfs:
        digest = sha2("text", 256).alias("digest")
        scan_dfs = (
            documents_df.select(digest, search_udf("text").alias("more"))
            for search_udf in extra_udfs
        )
        hits_df = reduce(DataFrame.union, scan_dfs).where(size("more.item_ids") > 0)
        array_cols = ("hit_words", "item_ids")
        merged_df = hits_df.groupBy("digest").agg(
            *(flatten(collect_set(f"more.{name}")).alias(name) for name in array_cols)
        )
        annotated_df = lookup_join(
            annotated_df.withColumn("digest", sha2("row.text", 256)),
            merged_df,
            ["digest"],
            "left",
        )
        result_cols |= {
            name: sort_array(array_union(result_cols[name], coalesce(name, array())))
            for name in array_cols
        }
    input_cols = (
        col("row")[name].alias(name)
        for name in documents_df.columns
        if name.lower() not in result_cols
    )
    return annotated_df.select(
        *input_cols, *(column.alias(name) for name, column in result_cols.items())
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Return the input rows, unchanged, for which :func:`find_contamination` finds no match."""
    annotated_df = find_contamination(
        documents_df.select("text", struct("*").alias("document")), benchmark_df, window
    )
    return annotated_df.where(size("hit_words") == 0).select("document.*")


def _searches(
    benchmark_df: DataFrame, window: int, group_bytes: int
) -> Iterator[Callable[..., Column]]:
    """Yield one search UDF per group of items (always at least one). Only one group is held in memory at a time."""
    if window < 1:
        raise ValueError(f"a window needs at least one word, got {window}")
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items_df = benchmark_df.where(isnotnull("text")).select(item_id, "text").distinct()
    item_bytes = (
        octet_length("text").cast("long")
        + octet_length("item_id")
        + _ITEM_OVERHEAD_BYTES
    )
    keyed_df = items_df.withColumns(
        {"whole": lit(0), "place": xxhash64("item_id", "text")}
    )
    offsets_df = (
        Timeline.of(keyed_df, ["whole"], ["place"]).running(end=total(item_bytes)).rows
    )
    grouped_df = checkpoint(
        offsets_df.withColumn("group", floor((col("end") - item_bytes) / group_bytes))
    )
    for group_id in range((grouped_df.agg(F.max("group")).first()[0] or 0) + 1):
        matcher = _NgramMatcher(
            grouped_df.where(col("group") == group_id).toArrow(), window
        )
        yield make_text_udf(benchmark_df.sparkSession, matcher.search, _MATCHES_SCHEMA)
