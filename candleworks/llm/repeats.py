"""Exact substring deduplication: remove long passages seen earlier in the corpus, using per-shard suffix arrays.

A suffix array only finds duplicates within its shard, so the corpus is partitioned to co-locate identical windows:

1. Assign each window a key shared by identical windows (see ``cores``). Text with a unique key has no duplicates.
2. Route all occurrences of a key by the location of its first occurrence. Adjacent keys of a copied passage also
   first occur in the same place, so the passage is shuffled in one piece.
3. Give each hot key its own route, and deduplicate its passages by keeping the earliest. If there are still too
   many distinct passages, split them again using longer cores, down to single windows if necessary.
4. Use each shard's suffix array and LCP array to find the first occurrence of each distinct window. Every other
   routed window is a duplicate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    floor,
    inline,
    isnotnull,
    lag,
    lit,
    octet_length,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from candleworks.llm import cores
from candleworks.llm.frequent import find_frequent_keys
from candleworks.llm.suffix_array import permuted_lcp_array, suffix_array
from candleworks.llm.tables import (
    stage,
    select_unique_documents,
    with_passthrough_columns,
)
from candleworks.llm.tasks import (
    BATCH_BYTES,
    BroadcastValue,
    list_array,
    map_groups,
    lengths_to_offsets,
    run_bounds,
    text_batches,
)
from candleworks.llm.words import encode_utf8
from candleworks.operators.skew import SkewAwareLookup

_BYTES_PER_ROUTE = 4096
_FINER_STRIDES = (8, 1)
_MAX_PASSAGE_LENGTH = 4096

_RANGE_SCHEMA = "doc_id bigint, start int, windows int"
_REMOVAL_SCHEMA = "kept binary, removed array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class RouteLimits:
    """Skew thresholds: a key is hot above ``holders`` occurrences, and is split above ``passages`` distinct passages.

    These limit each route to a few megabytes regardless of the data. They do not affect the result.
    """

    holders: int = 16
    passages: int = 4096


def find_repeated_spans(
    documents: DataFrame, window: int = 100, limits: RouteLimits = RouteLimits()
) -> DataFrame:
    """Return each ``doc_id`` with the maximal ``removed`` byte ranges of its UTF-8 text and the ``kept`` bytes.

    A byte is removed if it is part of a ``window``-byte substring that also starts earlier, either in a document
    with a smaller id or in the same document. Matches may overlap, never cross document boundaries, and are always
    evaluated against the original input.

    Null text is treated as empty. Rows with a null id are dropped, the greatest text is kept for duplicate ids, and
    other columns are ignored.
    """
    return _with_repeats_removed(
        select_unique_documents(documents), window, limits
    ).select("doc_id", "cut.removed", "cut.kept")


def remove_repeats(documents: DataFrame, window: int = 100) -> DataFrame:
    """Return one row per document id, with the spans from :func:`find_repeated_spans` removed from ``text``.

    Partial UTF-8 characters at span boundaries are also removed, and documents that become empty are dropped.
    Texts that were already null or empty are unchanged, as are all other columns.
    """
    deduped_df = _with_repeats_removed(
        with_passthrough_columns(documents),
        window,
        RouteLimits(),
        whole_characters=True,
    )
    text = when(isnotnull("text"), col("cut.kept").cast("string"))
    retained_df = deduped_df.where(
        (octet_length("cut.kept") > 0) | (size("cut.removed") == 0)
    )
    return retained_df.select(
        *(
            (text if name == "text" else col("rest")[name]).alias(name)
            for name in documents.columns
        )
    )


def _with_repeats_removed(
    df: DataFrame, window: int, limits: RouteLimits, whole_characters: bool = False
) -> DataFrame:
    """Add a ``cut`` struct column with the kept bytes and removed spans. Document ids must be unique."""
    if window < cores.MIN_WINDOW_BYTES:
        raise ValueError(
            f"a window needs at least {cores.MIN_WINDOW_BYTES} bytes, got {window}"
        )
    df = df.withColumn("doc_id", col("doc_id").cast("long"))
    runs_df = _route_candidate_runs(df.select("doc_id", "text"), window, limits.holders)
    routed_df = stage(_merge_adjacent_runs(runs_df), "repeat-routes")
    passages_df = stage(_extract_passages(df, routed_df, window), "repeat-passages")
    hot_key_dfs = _limit_passages_per_route(
        passages_df.where("crowded"), window, limits.passages
    )
    shards_df = reduce(
        DataFrame.unionByName,
        hot_key_dfs,
        passages_df.where(~col("crowded")).drop("crowded"),
    )
    first_occurrences_df = map_groups(
        shards_df,
        "route",
        partial(_find_first_occurrences, window=window),
        _RANGE_SCHEMA,
    )

    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_spans_udf(texts: pa.Array, boundaries: pa.Array) -> pa.Array:
        return _remove_spans(texts, boundaries, window, whole_characters)

    # Mark the UDF non-deterministic so that a downstream filter on its result does not evaluate it twice.
    removal_col = remove_spans_udf.asNondeterministic()("text", "edges")
    return df.join(
        _find_repeat_boundaries(routed_df, first_occurrences_df), "doc_id", "left"
    ).withColumn("cut", removal_col)


def _route_candidate_runs(
    texts_df: DataFrame, window: int, max_occurrences: int
) -> DataFrame:
    """Return runs of candidate duplicate windows, each with a ``route`` that depends only on its key."""
    frequent_keys = find_frequent_keys(
        texts_df,
        lambda batch: cores.compute_keyed_runs(batch, window).keys,
        at_least=max_occurrences + 1,
    )
    broadcast_keys = BroadcastValue(texts_df.sparkSession, frequent_keys)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_lookup = broadcast_keys.load()
        for batch in text_batches(batches):
            runs = cores.compute_keyed_runs(batch["text"], window)
            yield pa.record_batch(
                {
                    "key": runs.keys.view(np.int64),
                    "doc_id": batch["doc_id"].take(runs.text_numbers),
                    "run": runs.starts << 16 | runs.windows,
                    "frequent": frequent_lookup.counts(runs.keys) > 0,
                }
            )

    # This is the largest shuffle, so pack each run's start and length into one field.
    # Salt frequent keys with doc_id to avoid skew.
    runs_df = texts_df.mapInArrow(
        find_runs, "key bigint, doc_id bigint, run bigint, frequent boolean"
    )
    runs_df = runs_df.select(
        "key", "doc_id", "run", when(col("frequent"), col("doc_id")).alias("apart")
    )
    key_window = Window.partitionBy("key", "apart")
    key_stats_df = runs_df.select(
        "key",
        "doc_id",
        shiftright("run", 16).cast("int").alias("start"),
        col("run").bitwiseAND(0xFFFF).cast("int").alias("windows"),
        count("*").over(key_window).alias("holders"),
        F.min("doc_id").over(key_window).alias("first_doc_id"),
        shiftright(F.min("run").over(key_window), 16).alias("first_start"),
        isnotnull("apart").alias("frequent"),
    )
    is_hot_key = col("frequent") | (col("holders") > max_occurrences)
    route = when(is_hot_key, col("key")).otherwise(
        xxhash64("first_doc_id", floor(col("first_start") / _BYTES_PER_ROUTE))
    )
    is_candidate = is_hot_key | (col("holders") > 1)
    return key_stats_df.where(is_candidate).select(
        "doc_id", "start", "windows", route.alias("route"), is_hot_key.alias("crowded")
    )


def _merge_adjacent_runs(runs_df: DataFrame) -> DataFrame:
    """Merge adjacent runs that share a route."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    is_adjacent = lag(col("start") + col("windows")).over(doc_window) == col("start")
    is_continuation = is_adjacent & (lag("route").over(doc_window) == col("route"))
    marked_df = runs_df.withColumn(
        "begins", when(is_continuation, None).otherwise(col("start"))
    )
    filled_df = marked_df.withColumn(
        "begins",
        F.max("begins").over(doc_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    grouped = filled_df.groupBy(
        "doc_id",
        "route",
        "crowded",
        "begins",
        floor(col("start") / _MAX_PASSAGE_LENGTH),
    )
    merged_df = grouped.agg(
        F.min("start").alias("start"), F.sum("windows").cast("int").alias("windows")
    )
    return merged_df.select("doc_id", "start", "windows", "route", "crowded")


def _extract_passages(
    texts_df: DataFrame, routed_df: DataFrame, window: int
) -> DataFrame:
    """Extract the bytes covered by each run's windows into a ``passage`` column."""
    doc_runs_df = routed_df.groupBy("doc_id").agg(
        collect_list(struct("start", "windows", "route", "crowded")).alias("runs")
    )

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
            row_indices = batch["runs"].value_parent_indices().to_numpy()
            lengths = runs["windows"].to_numpy() + window - 1
            passages = _covered_bytes(
                batch["text"], row_indices, runs["start"].to_numpy(), lengths
            )
            runs = runs.drop_columns("windows").append_column(
                "doc_id", batch["doc_id"].take(row_indices)
            )
            yield runs.append_column("passage", passages)

    joined_df = texts_df.select("doc_id", "text").join(doc_runs_df, "doc_id")
    return joined_df.mapInArrow(
        extract_from_batches,
        "start int, route bigint, crowded boolean, doc_id bigint, passage binary",
    )


def _limit_passages_per_route(
    passages_df: DataFrame, window: int, max_passages: int
) -> Iterator[DataFrame]:
    """Deduplicate and split passages to at most ``max_passages`` per route, preserving all first occurrences."""
    for stride in _FINER_STRIDES:
        distinct_df = stage(_deduplicate_passages(passages_df), "repeat-distinct")
        oversized_routes = SkewAwareLookup(
            distinct_df.groupBy("route").count().where(col("count") > max_passages),
            ["route"],
        )
        if oversized_routes.table.isEmpty():
            yield distinct_df
            return
        yield oversized_routes.join(distinct_df, "left_anti")
        passages_df = _split_passages(
            oversized_routes.join(distinct_df, "left_semi"), window, stride
        )
    yield _deduplicate_passages(passages_df)


def _split_passages(passages_df: DataFrame, window: int, stride: int) -> DataFrame:
    def split_and_reroute(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, BATCH_BYTES * stride // window):
            runs = cores.compute_keyed_runs(batch["text"], window, stride)
            yield pa.record_batch(
                {
                    "route": runs.keys.view(np.int64),
                    "passage": _covered_bytes(
                        batch["text"],
                        runs.text_numbers,
                        runs.starts,
                        runs.windows + window - 1,
                    ),
                    "doc_id": batch["doc_id"].take(runs.text_numbers),
                    "start": batch["start"].to_numpy()[runs.text_numbers]
                    + runs.starts.astype(np.int32),
                }
            )

    texts_df = passages_df.withColumnRenamed("passage", "text")
    return texts_df.mapInArrow(
        split_and_reroute, "route bigint, passage binary, doc_id bigint, start int"
    )


def _covered_bytes(
    texts: pa.Array, row_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    encoded = encode_utf8(texts)
    spans = zip(row_indices.tolist(), starts.tolist(), lengths.tolist())
    return pa.array(
        [
            encoded[row_index][start : start + length]
            for row_index, start, length in spans
        ],
        pa.binary(),
    )


def _deduplicate_passages(passages_df: DataFrame) -> DataFrame:
    earliest_df = passages_df.groupBy("route", "passage").agg(
        F.min(struct("doc_id", "start")).alias("place")
    )
    return earliest_df.select("route", "passage", "place.*")


def _find_first_occurrences(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return the ranges of windows that have no earlier duplicate in the shard."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    passages = encode_utf8(shard["passage"])
    offsets = lengths_to_offsets([len(passage) for passage in passages])
    data = b"".join(passages)
    suffixes = suffix_array(data)
    group_starts = np.flatnonzero(
        (permuted_lcp_array(data, suffixes) < window).take(suffixes)
    )

    # Passages are concatenated in corpus order, so in each group of identical windows the first occurrence is the
    # lowest position whose window fits entirely within a passage.
    is_full_window = np.repeat(offsets[1:] - window, np.diff(offsets)) >= np.arange(
        len(data)
    )
    is_first = np.zeros(len(data) + 1, bool)
    is_first[
        np.minimum.reduceat(
            np.where(is_full_window.take(suffixes), suffixes, len(data)), group_starts
        )
    ] = True
    bounds = run_bounds(is_first[:-1])
    first_occurrence_mask = is_first[bounds[:-1]]
    starts = bounds[:-1][first_occurrence_mask]
    window_counts = np.diff(bounds)[first_occurrence_mask]
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    starts_in_doc = (
        shard["start"].to_numpy()[row_indices] + starts - offsets[row_indices]
    )
    columns = (
        shard["doc_id"].take(row_indices),
        starts_in_doc.astype(np.int32),
        window_counts.astype(np.int32),
    )
    return pa.record_batch(list(columns), names=["doc_id", "start", "windows"])


def _find_repeat_boundaries(
    routed_df: DataFrame, first_occurrences_df: DataFrame
) -> DataFrame:
    """Return sorted ``edges`` per document: alternating start and end offsets of its runs of duplicate windows."""

    def to_deltas(ranges_df: DataFrame, sign: int) -> DataFrame:
        def make_delta(position: Column, delta: int) -> Column:
            return struct(position.alias("at"), lit(delta).alias("change"))

        start = col("start")
        return ranges_df.select(
            "doc_id",
            inline(
                array(
                    make_delta(start, sign), make_delta(start + col("windows"), -sign)
                )
            ),
        )

    deltas_df = (
        to_deltas(routed_df, 1)
        .unionByName(to_deltas(first_occurrences_df, -1))
        .repartition("doc_id")
    )
    boundaries_df = (
        deltas_df.groupBy("doc_id", "at")
        .agg(F.sum("change").alias("change"))
        .where(col("change") != 0)
    )
    return boundaries_df.groupBy("doc_id").agg(
        sort_array(collect_list("at")).alias("edges")
    )


def _remove_spans(
    texts: pa.Array, boundaries: pa.Array, window: int, whole_characters: bool
) -> pa.StructArray:
    cleaned_texts, spans_per_doc = [], []
    for text, doc_boundaries in zip(encode_utf8(texts), boundaries.to_pylist()):
        removed_spans: list[list[int]] = []
        for start, end in (
            zip(doc_boundaries[::2], doc_boundaries[1::2]) if doc_boundaries else ()
        ):
            if removed_spans and start <= removed_spans[-1][1]:
                removed_spans[-1][1] = end + window - 1
            else:
                removed_spans.append([start, end + window - 1])
        offsets = [0, *(offset for span in removed_spans for offset in span), len(text)]
        segments = [text[start:end] for start, end in zip(offsets[::2], offsets[1::2])]
        if removed_spans and whole_characters:
            segments = [
                segment.decode(errors="ignore").encode() for segment in segments
            ]
        cleaned_texts.append(b"".join(segments))
        spans_per_doc.append(removed_spans)
    flat_spans = np.array(
        [span for removed_spans in spans_per_doc for span in removed_spans], np.int64
    ).reshape(-1, 2)
    span_structs = pa.StructArray.from_arrays(list(flat_spans.T), ["start", "end"])
    columns = pa.array(cleaned_texts, pa.binary()), list_array(
        lengths_to_offsets([len(removed_spans) for removed_spans in spans_per_doc]),
        span_structs,
    )
    return pa.StructArray.from_arrays(columns, ["kept", "removed"])
