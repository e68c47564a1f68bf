"""Near-duplicate embedding detection: Hamming tables over learned codes find candidates, exact cosines verify them.

Identical vectors are counted and deduplicated first. Each bucket of each table is identified by its smallest id,
the *pivot*. All buckets with the same pivot are compared together, so a vector is shuffled once per pivot rather
than once per table. Large clusters are split into tiles. A pair is counted only under the pivot of the first table
in which it collides, which keeps link counts exact without materialising pairs as rows.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from candleworks.llm.groups import assign_chunk, smallest_reachable, tile
from candleworks.llm.quantisation import Quantiser, scaled_components
from candleworks.llm.tables import bounded_sample, deduplicate_by_id, stage
from candleworks.llm.tasks import BroadcastValue, map_groups, run_bounds
from candleworks.operators.skew import (
    SPLITS_PER_PARTITION,
    SkewAwareLookup,
    lookup_join,
)
from candleworks.settings import get_shuffle_partitions

# Minimum ratio of table keys to vectors, which keeps collisions between unrelated vectors rare.
_KEYS_PER_VECTOR = 8
_MIN_KEY_BITS = 12

_ENCODE_BATCH_SIZE = 1024
_MIN_CHUNK_SIZE = 32


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    recall: float = 0.999,
    sample_size: int = 4096,
    chunk_vectors: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its component) and a ``kept`` flag.

    Two rows are linked if they have the same ``label`` and ``embedding`` length, and their double-precision cosine
    similarity is at least ``threshold``. There are no false positives. A link exactly at the threshold is found with
    a probability of about ``recall``, and closer pairs with a higher one. The codes are trained on at most
    ``sample_size`` vectors, but every vector is indexed. ``chunk_vectors`` limits the work per task and does not
    affect the result.

    Rows with a null label, or with a vector that is null, zero or contains a null or non-finite value, are never
    linked. Rows with a null id are dropped, the greatest row is kept for a duplicate id, and other columns are ignored.
    """
    if not (0.8 <= threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            f"the threshold must be from 0.8 to 1 and the recall below 1, got {threshold} and {recall}"
        )
    rows = deduplicate_by_id(
        embeddings.select(col("vec_id").cast("long"), "embedding", "label"), "vec_id"
    )
    is_finite = forall(
        "embedding", lambda value: (F.abs(value) < float("inf")).eqNullSafe(True)
    )
    valid_rows = rows.where(
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )
    copy_counts = valid_rows.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    )
    distinct_vectors = stage(copy_counts, "distinct-vectors")

    sample = (
        bounded_sample(distinct_vectors, "vec_id", sample_size, seed)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    key_bits = max(
        _MIN_KEY_BITS, (_KEYS_PER_VECTOR * distinct_vectors.count()).bit_length()
    )
    tiles = _assign_tiles(
        _with_pivots(
            distinct_vectors, Quantiser.fit(sample, key_bits, threshold, recall, seed)
        ),
        chunk_vectors,
    )
    compare = partial(_compare_tiles, threshold=threshold)
    edges = stage(
        map_groups(tiles, "tile", compare, "a bigint, b bigint, links bigint"),
        "vector-links",
    )

    link_counts = edges.groupBy(col("a").alias("original")).agg(
        F.sum("links").alias("links")
    )
    components = link_counts.join(smallest_reachable(edges, "original"), "original")
    result = lookup_join(
        _with_canonical_ids(rows, distinct_vectors), components, ["original"], "left"
    ).select(
        "vec_id",
        (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "original").alias("component_id"),
    )
    return result.withColumn("kept", col("vec_id") == col("component_id"))


def _with_canonical_ids(rows: DataFrame, distinct_vectors: DataFrame) -> DataFrame:
    """Map each ``vec_id`` to its canonical id (``original``) and its number of identical ``copies``."""
    content_hash = struct(
        xxhash64("label", "embedding"),
        xxhash64(size("embedding"), "embedding", "label"),
    )
    duplicates = distinct_vectors.where("copies > 1").select(
        content_hash.alias("content"), expr("vec_id as original"), "copies"
    )
    joined = lookup_join(
        rows.select("vec_id", content_hash.alias("content")),
        duplicates,
        ["content"],
        "left",
    )
    return joined.selectExpr(
        "vec_id",
        "coalesce(original, vec_id) as original",
        "coalesce(copies, 1) as copies",
    )


def _with_pivots(distinct_vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    """Return the vectors that share a bucket, with ``pivots`` by table. A vector alone in a bucket is its own pivot."""
    broadcast_quantiser = BroadcastValue(distinct_vectors.sparkSession, quantiser)

    @arrow_udf("array<bigint>")
    def compute_table_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_quantiser = broadcast_quantiser.load()
        for vectors in batches:
            for start in range(0, len(vectors), _ENCODE_BATCH_SIZE):
                yield local_quantiser.table_keys(
                    vectors.slice(start, _ENCODE_BATCH_SIZE)
                )

    encoded = distinct_vectors.withColumns(
        {"length": size("embedding"), "keys": compute_table_keys("embedding")}
    )
    encoded = stage(encoded.drop("embedding", "copies"), "vector-codes")
    entries = encoded.select(
        "vec_id", "label", "length", posexplode("keys").alias("table", "key")
    )
    bucket_columns = ["label", "length", "table", "key"]
    buckets = entries.groupBy(*bucket_columns).agg(
        F.min("vec_id").alias("pivot"), count("*").alias("members")
    )
    collisions = lookup_join(
        entries, buckets.where(col("members") > 1).drop("members"), bucket_columns
    )
    pivot_entries = collisions.groupBy("vec_id").agg(
        collect_list(struct("table", "pivot")).alias("pivots")
    )
    tables = sequence(lit(0), lit(quantiser.tables - 1))
    pivots = transform(
        tables, lambda table: coalesce(try_element_at("pivots", table), "vec_id")
    )
    pivot_maps = pivot_entries.withColumn("pivots", map_from_entries("pivots"))
    return stage(
        distinct_vectors.drop("label").join(
            pivot_maps.withColumn("pivots", pivots), "vec_id"
        ),
        "vector-candidates",
    )


def _assign_tiles(candidates: DataFrame, chunk_vectors: int) -> DataFrame:
    """Replicate each cluster member to every ``tile`` that pairs its ``chunk`` with a ``partner`` chunk."""
    members = candidates.withColumn("pivot", explode(array_distinct("pivots")))
    cluster_sizes = SkewAwareLookup(
        members.groupBy("pivot").agg(count("*").alias("members")).where("members > 1"),
        ["pivot"],
    )
    # Cap each tile at a fraction of all pairs, so even a single large cluster is spread across all executors.
    total_pairs = cluster_sizes.table.agg(F.sum(F.pow("members", 2))).first()[0] or 0
    pairs_per_tile = total_pairs / (
        SPLITS_PER_PARTITION * get_shuffle_partitions(candidates.sparkSession)
    )
    chunk_count = ceil(
        col("members")
        / min(chunk_vectors, max(math.sqrt(pairs_per_tile), _MIN_CHUNK_SIZE))
    )
    partners = explode(sequence(lit(0), chunk_count - 1)).alias("partner")
    replicated = cluster_sizes.join(members).select(
        "*", assign_chunk("vec_id", chunk_count).alias("chunk"), partners
    )
    return replicated.withColumn("tile", tile("pivot", "chunk", "partner")).drop(
        "members"
    )


def _compare_tiles(members: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    """Return each linked member ``a`` per tile, with its ``links`` count and smallest reachable id ``b`` in that tile."""
    members = members.sort_by(
        [("tile", "ascending"), ("pivot", "ascending"), ("vec_id", "ascending")]
    )
    tiles, tile_pivots, ids, copy_counts, chunks, partners = (
        members[name].to_numpy()
        for name in ("tile", "pivot", "vec_id", "copies", "chunk", "partner")
    )
    values, offsets = scaled_components(members["embedding"])
    table_pivots = members["pivots"].flatten().to_numpy().reshape(len(ids), -1)
    link_counts = np.zeros(len(ids), np.int64)
    roots = ids.copy()
    for start, end in pairwise(run_bounds(tiles, tile_pivots).tolist()):
        vectors = values[offsets[start] : offsets[end]].reshape(end - start, -1)
        src, dst = _find_similar_pairs(
            vectors, chunks[start:end], partners[start:end], threshold
        )
        collisions = table_pivots[start + src] == table_pivots[start + dst]
        is_first_collision = collisions.any(axis=1) & (
            table_pivots[start + src, collisions.argmax(axis=1)] == tile_pivots[start]
        )
        src = src[is_first_collision]
        dst = dst[is_first_collision]
        np.add.at(link_counts, start + src, copy_counts[start + dst])
        np.add.at(link_counts, start + dst, copy_counts[start + src])
        roots[start:end] = ids[start + _label_components(src, dst, end - start)]
    return pa.record_batch({"a": ids, "b": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _find_similar_pairs(
    vectors: np.ndarray, chunks: np.ndarray, partners: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that meet the cosine threshold, across a tile's two chunks or within its single chunk."""
    left = np.flatnonzero(chunks <= partners)
    right = np.flatnonzero(chunks >= partners)
    norms = np.linalg.norm(vectors, axis=1)
    is_similar = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    rows, columns = np.nonzero(
        np.triu(is_similar, 1) if chunks[0] == partners[0] else is_similar
    )
    return left[rows], right[columns]


def _label_components(src: np.ndarray, dst: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node with the smallest node in its component, using union-find with path compression."""
    roots = np.arange(node_count)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
