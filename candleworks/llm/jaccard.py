"""Exact clustering of near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each document emits blocks of its parity sketch (see ``parity_sketch``). Similar documents are guaranteed to share
   several, so each can drop its few most frequent blocks, which removes matches caused only by boilerplate phrases.
2. Each shared block is identified by its smallest document id, the *pivot*. All blocks with the same pivot form one
   candidate cluster, so a text is shuffled once per cluster rather than once per block, and pairs are never
   materialised as rows.
3. Tasks compare the members of a cluster, first by sketch and then exactly, and return only a spanning forest.
4. A cluster too large for one task is hashed into chunks in two different ways, which already connects any large
   group of duplicates. Members outside the cluster's largest component are then compared with all other members,
   tile by tile. Pages built from the same template skip this if their unique shingles already rule out a link.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from candleworks.llm import parity_sketch
from candleworks.llm.frequent import find_frequent_keys
from candleworks.llm.groups import assign_chunk, smallest_reachable, tile
from candleworks.llm.parity_sketch import Similarity
from candleworks.llm.tables import stage, select_unique_documents
from candleworks.llm.tasks import (
    BroadcastValue,
    map_groups,
    offsets_to_row_indices,
    run_bounds,
    text_batches,
    make_text_udf,
)
from candleworks.llm.words import Words
from candleworks.operators.skew import SkewAwareLookup, lookup_join

CHUNK_BYTES = 1 << 20

# Fixed overhead added to each cluster member's text size, which also limits the number of members per chunk.
_MEMBER_BYTES = 8 << 10

# Chunk size multiplier for tiles. A text is replicated to one tile per chunk, so larger chunks mean fewer copies.
_TILE_FACTOR = 8


@dataclass(frozen=True)
class _Shingler:
    """Executor-side shingling and comparison of texts."""

    size: int
    similarity: Similarity

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return Words.of(texts).shingle_sets(self.size)

    def shingles(self, texts: pa.Array) -> np.ndarray:
        return self.sets(texts)[0]

    def set_sizes(self, texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(self.sets(texts)[1]))

    def links_in_cells(self, members: pa.RecordBatch) -> pa.RecordBatch:
        shingles, offsets = self.sets(members["text"])
        component_ids = members["component_id"].to_numpy()
        edges = []
        for start, end in pairwise(run_bounds(members["cell"].to_numpy()).tolist()):
            cell_sets = (
                shingles[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            edges += parity_sketch.find_spanning_edges(
                *cell_sets, component_ids[start:end], self.similarity
            )
        return pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )


def find_near_duplicate_clusters(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Words are split on ASCII whitespace, with A-Z lower-cased. Two documents are linked if the Jaccard similarity of
    their shingle sets is at least ``threshold``. Shingles are compared by 64-bit hash. There are no false negatives.

    A text shorter than ``shingle_words`` words forms one shingle. Null and blank texts have none and are never linked.
    Rows with a null id are dropped, the greatest text is kept for a duplicate id, and other columns are ignored.
    ``chunk_bytes`` limits how much a task compares at a time and does not affect the result.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")
    shingler = _Shingler(shingle_words, Similarity.of(threshold))
    texts = select_unique_documents(documents)
    count_shingles = make_text_udf(documents.sparkSession, shingler.set_sizes, "bigint")
    shingle_counts = stage(
        texts.select("doc_id", count_shingles("text").alias("n_shingles")),
        "jaccard-sizes",
    )
    pivots = _select_pivots(
        _find_shared_blocks(texts, shingler), shingle_counts, shingler.similarity
    )
    candidates = stage(texts.join(pivots, "doc_id"), "jaccard-candidates")
    components = shingle_counts.join(
        _find_linked_documents(candidates, shingler, chunk_bytes), "doc_id", "left"
    )
    return components.withColumn("component_id", coalesce("component_id", "doc_id"))


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the rows with the smallest id in each cluster from :func:`find_near_duplicate_clusters`.

    All columns are preserved. Rows with a null id are kept, and rows that share an id are kept or dropped together.
    """
    components = find_near_duplicate_clusters(documents, shingle_words, threshold)
    duplicates = components.where(col("doc_id") != col("component_id")).select("doc_id")
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _find_linked_documents(
    candidates: DataFrame, shingler: _Shingler, chunk_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for the documents with at least one link."""
    weight = (octet_length("text").cast("long") + _MEMBER_BYTES).alias("weight")
    members = candidates.select(
        explode("pivots").alias("pivot"), "doc_id", "text", "n_shingles", weight
    )
    chunk_counts = members.groupBy("pivot").agg(
        ceil(F.sum("weight") / chunk_bytes).alias("chunks")
    )
    large_clusters = SkewAwareLookup(chunk_counts.where(col("chunks") > 1), ["pivot"])

    def find_edges(cells: DataFrame) -> DataFrame:
        cells = cells.select("cell", "component_id", "text")
        return stage(
            map_groups(cells, "cell", shingler.links_in_cells, "a bigint, b bigint"),
            "jaccard-links",
        )

    components = smallest_reachable(
        find_edges(_assign_chunks(large_clusters.join(members, "left"))), "doc_id"
    )
    if large_clusters.table.isEmpty():
        return components
    large_cluster_members = large_clusters.join(members, "left_semi").join(
        components, "doc_id", "left"
    )
    large_cluster_members = stage(
        large_cluster_members.withColumn(
            "component_id", coalesce("component_id", "doc_id")
        ),
        "jaccard-crowds",
    )
    extra_edges = find_edges(
        _open_tiles(
            _assign_comparison_groups(large_cluster_members, shingler),
            chunk_bytes * _TILE_FACTOR,
        )
    )
    if extra_edges.isEmpty():
        return components
    return smallest_reachable(
        extra_edges.unionByName(components.toDF("a", "b")), "doc_id"
    )


def _find_shared_blocks(texts: DataFrame, shingler: _Shingler) -> DataFrame:
    """Return a row per ``doc_id`` and shared block, with its document count (``holders``) and smallest id (``pivot``)."""
    broadcast_keys = BroadcastValue(
        texts.sparkSession, find_frequent_keys(texts, shingler.shingles)
    )

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_keys = broadcast_keys.load()
        for batch in text_batches(batches):
            shingles, offsets = shingler.sets(batch["text"])
            for band in parity_sketch.compute_signatures(
                shingles, offsets, frequent_keys.counts(shingles), shingler.similarity
            ):
                doc_ids = batch["doc_id"].take(band.set_numbers)
                yield pa.record_batch(
                    {
                        "block": band.keys.view(np.int64),
                        "doc_id": doc_ids,
                        "common": band.common,
                    }
                )

    # A common block can occur in any number of documents and would skew the window, so aggregate these separately.
    blocks = texts.mapInArrow(
        emit_blocks, "block bigint, doc_id bigint, common boolean"
    )
    blocks = blocks.select(
        "block", "doc_id", when(col("common"), col("doc_id")).alias("apart")
    )
    block_window = Window.partitionBy("block", "apart")
    is_common = isnotnull("apart")
    block_stats = blocks.withColumns(
        {
            "pivot": F.min("doc_id").over(block_window),
            "holders": count("*").over(block_window),
        }
    )
    shared_blocks = block_stats.where(is_common | (col("holders") > 1)).withColumn(
        "block", when(is_common, col("block"))
    )
    shared_blocks = stage(shared_blocks.drop("apart"), "jaccard-blocks")

    common_blocks = shared_blocks.where(isnotnull("block")).select("block", "doc_id")
    pivots = common_blocks.groupBy("block").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("holders")
    )
    common_with_pivots = lookup_join(
        common_blocks, pivots.where(col("holders") > 1), ["block"]
    )
    return (
        shared_blocks.where(isnull("block"))
        .unionByName(common_with_pivots)
        .drop("block")
    )


def _select_pivots(
    shared_blocks: DataFrame, shingle_counts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each document's distinct ``pivots`` after dropping its most frequent blocks.

    The number dropped equals the number of spare blocks in its smallest possible match. This guarantees that two
    matching documents both keep the least frequent block they share.
    """
    numerator, denominator = similarity.least.as_integer_ratio()
    spare_count = floor(
        col("n_shingles")
        * numerator
        / (denominator * parity_sketch.ELEMENTS_PER_SPARE_BLOCK)
    )
    block_counts = (
        shared_blocks.groupBy("doc_id", "holders", "pivot")
        .agg(count("*").alias("blocks"))
        .join(shingle_counts, "doc_id")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("holders"), desc("pivot")
    )
    remaining = block_counts.withColumn(
        "blocks", F.sum("blocks").over(frequency_window)
    ).where(col("blocks") > spare_count)
    return remaining.groupBy("doc_id", "n_shingles").agg(
        collect_set("pivot").alias("pivots")
    )


def _assign_chunks(members: DataFrame) -> DataFrame:
    """Assign a small cluster to one ``cell``, and hash a large one into its ``chunks`` twice with different seeds."""
    replicated = members.withColumn(
        "deal", explode(when(isnull("chunks"), lit([0])).otherwise(lit([0, 1])))
    )
    cell = xxhash64(
        "pivot", "deal", assign_chunk("doc_id", "chunks", xxhash64("pivot", "deal"))
    )
    return replicated.withColumns({"cell": cell, "component_id": col("doc_id")})


def _assign_comparison_groups(members: DataFrame, shingler: _Shingler) -> DataFrame:
    """Keep the members that can still gain a link, and assign each a group (``team``) that needs no internal comparison.

    A shingle unique to one member is in its symmetric difference with every other member. A member with too many
    unique shingles cannot be linked at all, and two members whose unique shingles each use over half the allowed
    difference cannot be linked to each other. The latter form the null group; every other group is a component.
    """

    def emit_shingle_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            shingles, offsets = shingler.sets(batch["text"])
            distinct, first_indices, doc_counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            doc_ids = batch["doc_id"].take(
                offsets_to_row_indices(offsets)[first_indices]
            )
            yield pa.record_batch(
                {
                    "shingle": distinct.view(np.int64),
                    "doc_id": doc_ids,
                    "holders": doc_counts,
                }
            )

    texts = members.select("doc_id", "text").distinct()
    by_shingle = texts.mapInArrow(
        emit_shingle_counts, "shingle bigint, doc_id bigint, holders bigint"
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders")
    ).where("holders = 1")
    member_stats = members.join(
        unique_shingles.groupBy("doc_id").agg(count("*").alias("own")), "doc_id", "left"
    )
    numerator, denominator = shingler.similarity.least.as_integer_ratio()
    unique_count = zeroifnull("own")
    difference_budget = col("n_shingles") * (denominator - numerator)
    group_id = when(
        unique_count * (denominator + numerator) <= difference_budget,
        col("component_id"),
    )
    return stage(
        member_stats.where(unique_count * denominator <= difference_budget).withColumn(
            "team", group_id
        ),
        "jaccard-teams",
    )


def _open_tiles(members: DataFrame, chunk_bytes: int) -> DataFrame:
    """Replicate members to cells that cover every pair in a cluster, except pairs within its largest comparison group."""
    group_sizes = members.groupBy("pivot", "team").agg(F.sum("weight").alias("weight"))
    layouts = group_sizes.groupBy("pivot").agg(
        max_by("team", struct("weight", "team")).alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / chunk_bytes).alias("outer_chunks"),
        ceil(F.max("weight") / chunk_bytes).alias("inner_chunks"),
    )
    outer_chunks = col("outer_chunks")
    inner_chunks = col("inner_chunks")
    in_largest = col("team").eqNullSafe(col("largest"))
    chunk = when(
        in_largest, outer_chunks + assign_chunk("doc_id", inner_chunks)
    ).otherwise(assign_chunk("doc_id", outer_chunks))
    partners = sequence(
        lit(0),
        when(in_largest, outer_chunks).otherwise(outer_chunks + inner_chunks) - 1,
    )
    members_with_layout = lookup_join(
        members, layouts.where(outer_chunks > 0), ["pivot"]
    )
    replicated = members_with_layout.select(
        "*", chunk.alias("chunk"), explode(partners).alias("partner")
    )
    return replicated.withColumn("cell", tile("pivot", "chunk", "partner"))
