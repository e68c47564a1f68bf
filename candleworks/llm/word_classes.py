"""Distributed exchange clustering of a full vocabulary (based on Uszkoreit and Brants, 2008).

Words are keyed by a 64-bit hash and hash-partitioned into *blocks*. Bigrams are counted in *tiles*, one per pair of
blocks. For the sweeps, each block is split into *shards*: a row of the class table holds one shard's class
assignments, and a row of the link table holds its words' neighbours and bigram counts, both as packed arrays. Each
sweep scans the link table once in place and updates the class bigram matrix from the links of the words that moved.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    zeroifnull,
)

from candleworks.llm import exchange
from candleworks.llm.tables import stage, stage_briefly
from candleworks.llm.tasks import (
    BroadcastValue,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_bounds,
    text_batches,
)
from candleworks.llm.words import Words
from candleworks.settings import BROADCAST_BYTES

_WORDS_PER_BLOCK = 1 << 17
_TOKENS_PER_TILE = 1 << 17
_TOKENS_PER_SHARD = 1 << 20
_SHARDS_PER_FILE = 2
_SHARDS_PER_TASK = 24
_MOVED_SHARDS_PER_TASK = 64
_PORTION_BYTES = 8 << 20
_WORDS_AT_ONCE = 2048

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20

# Key of the end-of-text token, which is always the only member of class 0.
_END = 0

# Link counts are stored in one byte. Counts at or above this value go in a separate overflow array.
_LARGE = 255
_EXACT_IN_SINGLE = 1 << 24

_TILES = "block int, peer int, words binary, neighbours binary, counts binary"
_PIECES = "shard int, side int, words binary, neighbours binary, counts binary"
_LINKS = (
    "shard int, words binary, cuts binary, repeats binary, lengths binary, neighbours binary, counts binary,"
    " large binary"
)
_MOVES = (
    "shard int, classes binary, offered double, taken double, change binary, old binary, new binary, lengths binary,"
    " neighbours binary, counts binary"
)

# Tuples of (row, classes of its shard's words, classes of its ``neighbours``).
_RowsWithClasses = Iterator[tuple[dict, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _ShardLayout:
    """Each block is split into ``slices`` shards. A word's ID is ``shard * stride`` plus its index in the shard."""

    class_count: int
    shards: int
    slices: int
    stride: int

    @property
    def class_kind(self) -> np.dtype:
        return np.min_scalar_type(self.class_count)

    @property
    def number_kind(self) -> np.dtype:
        return np.dtype(np.int32 if self.shards * self.stride < 1 << 31 else np.int64)


def cluster_words(
    texts: DataFrame, start: DataFrame, class_count: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the vocabulary and return the ``word_class`` of each ``key``, plus the class bigram count matrix.

    ``start`` holds the ``key``, ``count`` and initial ``word_class`` of every word in ``texts``. Each sweep finds the
    best class for every word. Simultaneous moves can conflict, so only a fraction is applied, and a sweep that lowers
    the likelihood is rolled back. Clustering converges when the total gain of all proposed moves is negligible.
    """
    vocab_size, num_tokens = start.agg(F.count("*"), zeroifnull(F.sum("count"))).first()
    num_blocks = 1 + max(
        vocab_size // _WORDS_PER_BLOCK, math.isqrt(num_tokens // _TOKENS_PER_TILE)
    )
    num_slices = 1 + num_tokens // num_blocks // _TOKENS_PER_SHARD
    class_dtype = np.min_scalar_type(class_count)
    with stage_briefly(_pack_into_blocks(start, num_blocks, class_dtype)) as by_block:
        max_block_size = (
            by_block.agg(F.max(length("classes"))).first()[0] // class_dtype.itemsize
        )
        layout = _ShardLayout(
            class_count,
            num_blocks * num_slices,
            num_slices,
            math.ceil(max_block_size / num_slices),
        )
        keys = stage(_split_into_shards(by_block, layout), "word-shards")
        links = _build_link_table(texts, by_block, num_blocks, layout)
    links = links.coalesce(
        max(
            texts.sparkSession.sparkContext.defaultParallelism,
            layout.shards // _SHARDS_PER_TASK,
        )
    )
    with _limit_arrow_batch_size(texts.sparkSession):
        classes, class_bigrams = _sweep_until_converged(links, keys, layout)
    return (
        _unpack_word_classes(
            classes.join(keys.drop("classes").hint("merge"), "shard"), class_dtype
        ),
        class_bigrams,
    )


def _sweep_until_converged(
    links: DataFrame, start: DataFrame, layout: _ShardLayout
) -> tuple[DataFrame, np.ndarray]:
    """Return the final class table and its bigram matrix. Only the current and candidate tables are held at once."""
    classes = _ClassTable(start, layout)
    move_fraction = 0.5
    class_bigrams = _sum_class_bigrams(
        classes, links, _count_shard_class_bigrams, layout
    )
    for sweep in count():
        gains = Observation()
        moves = _propose_moves(
            links, classes, layout, class_bigrams, move_fraction, sweep
        )
        staged = stage(
            moves.observe(
                gains, *(F.sum(name).alias(name) for name in ("offered", "taken"))
            ),
            "word-classes",
        )
        proposed_gain, expected_gain = itemgetter("offered", "taken")(gains.get)
        if (proposed_gain or 0) <= exchange.MIN_GAIN * class_bigrams.sum():
            classes.release()
            return classes.table, class_bigrams
        staged = staged.coalesce(math.ceil(layout.shards / _MOVED_SHARDS_PER_TASK))
        candidate = _ClassTable(staged, layout)
        new_bigrams = class_bigrams + _sum_class_bigrams(
            candidate, staged.drop("classes"), _compute_bigram_deltas, layout
        )
        actual_gain = exchange.class_log_likelihood(
            new_bigrams
        ) - exchange.class_log_likelihood(class_bigrams)
        if actual_gain > 0:
            classes, candidate, class_bigrams = candidate, classes, new_bigrams
        candidate.release()
        # The loss from conflicting moves is quadratic in the move fraction. Use the optimum for the observed loss.
        loss_ratio = 1 - actual_gain / expected_gain if expected_gain else 0
        move_fraction = min(0.9, move_fraction / float(np.clip(2 * loss_ratio, 0.5, 2)))


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the Arrow batch size. Packed rows are megabytes each, and small batches allow buffer reuse."""
    previous = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous)


class _ClassTable:
    """Class assignments for all words: broadcast once as an array if within the broadcast limit, otherwise joined."""

    def __init__(self, table: DataFrame, layout: _ShardLayout):
        self.table = table.select("shard", "classes")
        self._layout = layout
        self._shared = None
        if (
            layout.shards * layout.stride * layout.class_kind.itemsize
            <= BROADCAST_BYTES.of(table.sparkSession)
        ):
            all_classes = np.zeros((layout.shards, layout.stride), layout.class_kind)
            for shard, packed in self.table.collect():
                all_classes[shard, : len(packed) // all_classes.itemsize] = (
                    np.frombuffer(packed, all_classes.dtype)
                )
            self._shared = BroadcastValue(table.sparkSession, all_classes)

    def map(
        self,
        df: DataFrame,
        func: Callable[[_RowsWithClasses], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each partition's rows and their classes. ``df`` must have at most one row per ``shard``."""
        broadcast, layout = self._shared, self._layout

        def attach_classes(batches: Iterator[pa.RecordBatch]) -> _RowsWithClasses:
            all_classes = broadcast.load() if broadcast else None
            for row in _iter_rows(batches):
                neighbour_ids = np.frombuffer(row["neighbours"], layout.number_kind)
                if broadcast:
                    yield row, all_classes[row["shard"]], all_classes.take(
                        neighbour_ids
                    )
                else:
                    neighbour_classes = np.frombuffer(
                        b"".join(row["near"] or ()), layout.class_kind
                    )
                    _, inverse = np.unique(neighbour_ids, return_inverse=True)
                    yield row, np.frombuffer(
                        row["classes"], layout.class_kind
                    ), neighbour_classes[inverse]

        return (df if broadcast else self._joined(df)).mapInArrow(
            lambda batches: func(attach_classes(batches)), schema
        )

    def release(self) -> None:
        if self._shared:
            self._shared.release()

    def _joined(self, df: DataFrame) -> DataFrame:
        """Join in each shard's ``classes`` and the classes of its distinct neighbours (``near``), in word ID order."""
        layout = self._layout

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in _iter_rows(batches):
                peers, indices = divmod(
                    np.unique(np.frombuffer(row["neighbours"], layout.number_kind)),
                    layout.stride,
                )
                bounds = run_bounds(peers)
                targets = peers[bounds[:-1]].astype(np.int32)
                indices = list_array(bounds, indices.astype(np.int32))
                yield pa.record_batch(
                    {
                        "shard": np.full_like(targets, row["shard"]),
                        "peer": targets,
                        "places": indices,
                    }
                )

        def resolve_requests(peer_requests: pa.Table, peer_shard: pa.Table) -> pa.Table:
            classes = np.frombuffer(peer_shard["classes"][0].as_py(), layout.class_kind)
            indices = peer_requests["places"]
            bounds = lengths_to_offsets(pc.list_value_length(indices).to_numpy())
            neighbour_classes = _pack_slices(
                classes[pc.list_flatten(indices).to_numpy()], bounds
            )
            return peer_requests.drop_columns("places").append_column(
                "near", neighbour_classes
            )

        requests = df.select("shard", "neighbours").mapInArrow(
            build_requests, "shard int, peer int, places array<int>"
        )
        by_peer = requests.groupBy("peer").cogroup(
            self.table.toDF("peer", "classes").groupBy("peer")
        )
        responses = by_peer.applyInArrow(
            resolve_requests, "shard int, peer int, near binary"
        )
        sorted_classes = sort_array(collect_list(struct("peer", "near")))["near"].alias(
            "near"
        )
        class_lookup = self.table.join(
            responses.groupBy("shard").agg(sorted_classes).hint("merge"),
            "shard",
            "left",
        )
        return df.repartition(layout.shards, "shard").join(
            class_lookup.hint("merge"), "shard"
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, with binary values as zero-copy buffers."""

    def unwrap(scalar: pa.Scalar) -> object:
        return (
            scalar.as_buffer()
            if scalar.is_valid and isinstance(scalar, pa.BinaryScalar)
            else scalar.as_py()
        )

    for batch in batches:
        columns = dict(zip(batch.column_names, batch.columns))
        for index in range(batch.num_rows):
            yield {name: unwrap(column[index]) for name, column in columns.items()}


def _single_row_batch(**values: int | float | np.ndarray) -> pa.RecordBatch:
    def to_column(value: int | float | np.ndarray) -> pa.Array:
        if isinstance(value, np.ndarray):
            return pa.array([value.tobytes()], pa.binary())
        return pa.array(
            [value], pa.float64() if isinstance(value, float) else pa.int32()
        )

    return pa.record_batch({name: to_column(value) for name, value in values.items()})


def _pack_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``bounds`` into one binary value."""
    buffers = [None, pa.py_buffer(bounds * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _counts(row: dict, size: int, name: str = "counts") -> np.ndarray:
    """Decode ``size`` counts produced by :func:`_downcast_counts`, inferring the dtype from the buffer length."""
    return np.frombuffer(row[name], f"u{len(row[name]) // size if size else 1}").astype(
        np.int64
    )


def _places(tile: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(tile["words"], np.int32), np.frombuffer(
        tile["neighbours"], np.int32
    )


def _pack_into_blocks(start: DataFrame, num_blocks: int, kind: np.dtype) -> DataFrame:
    def pack(words: pa.Table) -> pa.Table:
        words = words.sort_by("word_class")
        keys, first_indices = np.unique(words["key"].to_numpy(), return_index=True)
        classes = words["word_class"].to_numpy()[first_indices].astype(kind)
        return pa.Table.from_batches(
            [_single_row_batch(block=keys[0] % num_blocks, keys=keys, classes=classes)]
        )

    end_token = start.sparkSession.range(1).select(lit(_END), lit(0))
    vocab = (
        start.select("key", "word_class")
        .union(end_token)
        .withColumn("block", pmod("key", lit(num_blocks)))
    )
    return vocab.groupBy("block").applyInArrow(
        pack, "block int, keys binary, classes binary"
    )


def _split_into_shards(by_block: DataFrame, layout: _ShardLayout) -> DataFrame:
    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            keys = np.frombuffer(row["keys"], np.int64)
            classes = np.frombuffer(row["classes"], layout.class_kind)
            for offset in range(layout.slices):
                in_shard = slice(offset, None, layout.slices)
                yield _single_row_batch(
                    shard=row["block"] * layout.slices + offset,
                    keys=keys[in_shard],
                    classes=classes[in_shard],
                )

    return by_block.mapInArrow(split_blocks, "shard int, keys binary, classes binary")


def _unpack_word_classes(by_shard: DataFrame, kind: np.dtype) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            classes = np.frombuffer(row["classes"], kind).astype(np.int32)
            yield pa.record_batch(
                {"key": np.frombuffer(row["keys"], np.int64), "word_class": classes}
            )

    return by_shard.mapInArrow(unpack, "key bigint, word_class int")


def _build_link_table(
    texts: DataFrame, keys: DataFrame, num_blocks: int, layout: _ShardLayout
) -> DataFrame:
    partial_tiles = _with_keys(_count_word_bigrams(texts, num_blocks), keys, num_blocks)
    with (
        stage_briefly(partial_tiles.mapInArrow(_index_words, _TILES)) as half_indexed,
        _limit_arrow_batch_size(texts.sparkSession),
        stage_briefly(
            _with_keys(_transpose_tiles(half_indexed), keys, num_blocks).mapInArrow(
                _index_transposed_words, _TILES
            )
        ) as tiles,
    ):
        fragments = _pieces(tiles, layout).repartitionById(
            math.ceil(layout.shards / _SHARDS_PER_FILE), "shard"
        )
        return stage(
            _assemble_link_rows(fragments.sortWithinPartitions("shard"), layout),
            "word-links",
        )


def _count_word_bigrams(texts: DataFrame, num_blocks: int) -> DataFrame:
    """Count bigrams per batch as partial tiles: key ``words[i]`` precedes ``neighbours[i]`` ``counts[i]`` times."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _PORTION_BYTES):
            words = Words.of(batch["text"])
            tokens = pc.dictionary_encode(
                np.insert(words.hashes().view(np.int64), words.offsets[1:], _END)
            )
            vocab = tokens.dictionary.to_numpy()
            token_ids = tokens.indices.to_numpy().astype(np.int64)
            bigrams, counts = np.unique(
                np.roll(token_ids, 1) << 32 | token_ids, return_counts=True
            )
            left_ids = bigrams >> 32
            right_ids = bigrams & 0xFFFFFFFF
            block_ids = vocab % num_blocks
            tile_ids = _downcast_counts(
                block_ids[left_ids] * num_blocks + block_ids[right_ids]
            )
            order = np.argsort(tile_ids, kind="stable")
            bounds = run_bounds(tile_ids[order])
            block, peer = (
                side.astype(np.int32)
                for side in divmod(tile_ids[order[bounds[:-1]]], np.int64(num_blocks))
            )
            columns = {
                "words": vocab[left_ids],
                "neighbours": vocab[right_ids],
                "counts": _downcast_counts(counts),
            }
            packed = {
                name: _pack_slices(values[order], bounds)
                for name, values in columns.items()
            }
            yield pa.record_batch({"block": block, "peer": peer, **packed})

    return texts.mapInArrow(count_bigrams, _TILES)


def _transpose_tiles(tiles: DataFrame) -> DataFrame:
    return tiles.toDF("peer", "block", "neighbours", "words", "counts")


def _with_keys(tiles: DataFrame, keys: DataFrame, num_blocks: int) -> DataFrame:
    """Union ``tiles`` with ``keys``, partitioned by block and sorted so each block's key row precedes its tiles."""
    combined = tiles.unionByName(keys.select("block", "keys"), allowMissingColumns=True)
    return combined.repartitionById(num_blocks, "block").sortWithinPartitions(
        "block", "peer"
    )


def _index_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge partial tiles and replace the keys in ``words`` with their indices in the block."""
    for block, rows in groupby(_iter_rows(batches), itemgetter("block")):
        keys = next(rows)["keys"]
        for peer, tile_rows in groupby(rows, itemgetter("peer")):
            parts = list(tile_rows)
            words, neighbours = (
                b"".join(part[name] for part in parts)
                for name in ("words", "neighbours")
            )
            encoded_neighbours = pc.dictionary_encode(
                np.frombuffer(neighbours, np.int64)
            )
            bigrams = encoded_neighbours.indices.to_numpy().astype(
                np.int64
            ) << 32 | _find_key_indices(words, keys)
            bigrams, inverse = np.unique(bigrams, return_inverse=True)
            counts = np.bincount(
                inverse,
                np.concatenate(
                    [_counts(part, len(part["words"]) // 8) for part in parts]
                ),
            )
            words = bigrams.astype(np.int32)
            neighbours = encoded_neighbours.dictionary.to_numpy()[bigrams >> 32]
            yield _single_row_batch(
                block=block,
                peer=peer,
                words=words,
                neighbours=neighbours,
                counts=_downcast_counts(counts),
            )


def _index_transposed_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace the keys in ``words`` with indices, for merged tiles whose ``neighbours`` are already indexed."""
    for _, rows in groupby(_iter_rows(batches), itemgetter("block")):
        keys = next(rows)["keys"]
        for tile in rows:
            neighbours = np.frombuffer(tile["neighbours"], np.int32)
            words = _find_key_indices(tile["words"], keys).astype(np.int32)
            counts = _downcast_counts(_counts(tile, len(neighbours)))
            yield _single_row_batch(
                block=tile["block"],
                peer=tile["peer"],
                words=words,
                neighbours=neighbours,
                counts=counts,
            )


def _find_key_indices(keys: bytes, sorted_keys: bytes) -> np.ndarray:
    encoded = pc.dictionary_encode(np.frombuffer(keys, np.int64))
    return np.searchsorted(
        np.frombuffer(sorted_keys, np.int64), encoded.dictionary.to_numpy()
    )[encoded.indices.to_numpy()]


def _pieces(transposed_tiles: DataFrame, layout: _ShardLayout) -> DataFrame:
    """Emit each bigram to both words' shards. The neighbour is the successor on ``side`` 0, the predecessor on 1."""
    num_slices = layout.slices

    def split_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_rows(batches):
            endpoints = []
            for block, indices_in_block in zip(
                (tile["block"], tile["peer"]), _places(tile)
            ):
                indices = indices_in_block // num_slices
                endpoints.append(
                    (indices_in_block + (block - indices) * num_slices, indices)
                )
            counts = _downcast_counts(_counts(tile, len(indices)))
            for side, ((shards, indices), (peers, peer_indices)) in enumerate(
                (endpoints[::-1], endpoints)
            ):
                neighbour_ids = (
                    peers.astype(layout.number_kind) * layout.stride + peer_indices
                )
                order = np.argsort(_downcast_counts(shards), kind="stable")
                bounds = run_bounds(shards[order])
                shard, columns = shards[order[bounds[:-1]]], {
                    "words": indices,
                    "neighbours": neighbour_ids,
                    "counts": counts,
                }
                packed = {
                    name: _pack_slices(values[order], bounds)
                    for name, values in columns.items()
                }
                yield pa.record_batch(
                    {"shard": shard, "side": np.full_like(shard, side), **packed}
                )

    return transposed_tiles.mapInArrow(split_tiles, _PIECES)


def _assemble_link_rows(fragments: DataFrame, layout: _ShardLayout) -> DataFrame:
    """Merge ``fragments`` into the link table, with one row of adjacency lists per shard.

    ``words`` is sorted by ascending frequency, and ``cuts`` splits it into buckets of similar frequency. Each word has
    two ``lengths``, for its successors and predecessors in ``neighbours``. Self-loops are stored in ``repeats``.
    """

    def unpack(fragment: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        list_ids = np.frombuffer(fragment["words"], np.int32) * 2 + fragment["side"]
        return (
            list_ids,
            np.frombuffer(fragment["neighbours"], layout.number_kind),
            _downcast_counts(_counts(fragment, len(list_ids))),
        )

    def assemble_shard(shard: int, shard_rows: Iterator[dict]) -> pa.RecordBatch:
        list_ids, neighbours, counts = map(
            np.concatenate, zip(*map(unpack, shard_rows))
        )
        totals = np.bincount(list_ids >> 1, counts)
        num_words = len(totals)
        words = np.argsort(totals, kind="stable").astype(np.int32)
        bucket_bounds = run_bounds(
            np.arange(num_words) // _WORDS_AT_ONCE, np.frexp(totals[words])[1] // 2
        )

        # A self-loop (a word following itself) appears on both sides, so halve its count.
        is_self_loop = neighbours - shard * layout.stride == list_ids >> 1
        repeats = (
            np.bincount(list_ids[is_self_loop] >> 1, counts[is_self_loop], num_words)[
                words
            ]
            // 2
        )
        list_ids = np.argsort(words).astype(np.int32)[list_ids >> 1] * 2 + (
            list_ids & 1
        )
        list_ids[is_self_loop] = 2 * num_words
        lengths = np.bincount(list_ids, minlength=2 * num_words)[: 2 * num_words]
        order = np.argsort(list_ids)[: lengths.sum()]
        counts = counts[order]
        return _single_row_batch(
            shard=shard,
            words=words,
            cuts=bucket_bounds,
            repeats=_downcast_counts(repeats),
            lengths=_downcast_counts(lengths),
            neighbours=neighbours[order],
            counts=np.minimum(counts, _LARGE).astype(np.uint8),
            large=counts[counts >= _LARGE].astype(np.int64),
        )

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, shard_rows in groupby(_iter_rows(batches), itemgetter("shard")):
            yield assemble_shard(shard, shard_rows)

    return fragments.mapInArrow(assemble_partition, _LINKS)


class _LinkRow:
    """A deserialized row of the link table."""

    def __init__(self, row: dict):
        self.words = np.frombuffer(row["words"], np.int32)
        self.cuts = np.frombuffer(row["cuts"], np.int64)
        self.repeats = _counts(row, len(self.words), "repeats")
        self.lengths = _counts(row, 2 * len(self.words), "lengths")
        self.starts = lengths_to_offsets(self.lengths)
        capped = np.frombuffer(row["counts"], np.uint8)
        overflow = np.frombuffer(row["large"], np.int64)
        self.counts = capped.astype(_downcast_counts(overflow).dtype)
        self.counts[capped == _LARGE] = overflow

    def screened(
        self, move_filter: exchange.MoveFilter, classes: np.ndarray, theirs: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each frequency bucket, yield the indices and context counts of the words that may gain from a move.

        ``classes`` holds the class of each word, and ``theirs`` the class of each neighbour.
        """
        class_count = move_filter.class_count
        width = 2 * move_filter.class_count + 1
        cell_offsets = (
            np.arange(_WORDS_AT_ONCE)[:, None] * width + [0, class_count]
        ).ravel()
        for start, end in pairwise(self.cuts.tolist()):
            link_slice = slice(self.starts[2 * start], self.starts[2 * end])
            lengths = self.lengths[2 * start : 2 * end]
            indices = np.arange(start, end)
            neighbour_classes = theirs[link_slice]
            counts = self.counts[link_slice]
            total = int(counts.sum()) + int(self.repeats[start:end].sum())
            # Many words occur only once, and these can be filtered without building a context matrix.
            if total == len(lengths) and lengths.all():
                passed = move_filter.may_gain_once(
                    neighbour_classes[::2], neighbour_classes[1::2], classes[start:end]
                )
                indices = indices[passed]
                neighbour_classes = neighbour_classes.reshape(-1, 2)[passed].ravel()
                lengths = lengths[: len(neighbour_classes)]
                counts = counts[: len(neighbour_classes)]
            contexts = np.zeros(
                (len(indices), width), np.float32 if total < _EXACT_IN_SINGLE else float
            )
            cells = np.repeat(cell_offsets[: len(lengths)], lengths)
            cells += neighbour_classes
            np.add.at(contexts.reshape(-1), cells, counts.astype(contexts.dtype))
            contexts[:, -1] = self.repeats[indices]
            passed = move_filter.may_gain(contexts, classes[indices])
            yield indices[passed], contexts[passed]


def _sum_class_bigrams(
    classes: _ClassTable,
    df: DataFrame,
    count_fn: Callable[..., np.ndarray],
    layout: _ShardLayout,
) -> np.ndarray:
    """Sum the class bigram matrices that ``count_fn`` returns for the rows of ``df``."""
    class_count = layout.class_count

    def sum_partition(rows: _RowsWithClasses) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (count_fn(*row, layout) for row in rows),
            np.zeros((class_count, class_count)),
        ).ravel()
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(totals),
                "count": totals[totals != 0].astype(np.int64),
            }
        )

    class_bigrams = np.zeros((class_count, class_count))
    for cell, total in (
        classes.map(df, sum_partition, "cell bigint, count bigint")
        .groupBy("cell")
        .sum("count")
        .collect()
    ):
        class_bigrams.flat[cell] = total
    return class_bigrams


def _build_count_matrix(
    rows: np.ndarray,
    lengths: np.ndarray,
    columns: np.ndarray,
    counts: np.ndarray,
    size: int,
) -> np.ndarray:
    """Sum ``counts`` into a square matrix. The row indices are run-length encoded as ``rows`` and ``lengths``."""
    return np.bincount(
        np.repeat(rows * np.int64(size), lengths) + columns, counts, size**2
    ).reshape(size, size)


def _count_shard_class_bigrams(
    row: dict, own: np.ndarray, theirs: np.ndarray, layout: _ShardLayout
) -> np.ndarray:
    """Return the class bigram matrix for bigrams whose first word is in this shard."""
    links = _LinkRow(row)
    class_count = layout.class_count
    is_successor = np.repeat(np.arange(len(links.lengths)) % 2 == 0, links.lengths)
    matrix = _build_count_matrix(
        own[links.words],
        links.lengths[::2],
        theirs[is_successor],
        links.counts[is_successor],
        class_count,
    )
    return matrix + np.diag(np.bincount(own[links.words], links.repeats, class_count))


def _compute_bigram_deltas(
    moves: dict, own: np.ndarray, theirs: np.ndarray, layout: _ShardLayout
) -> np.ndarray:
    """Add the delta for bigrams that start with a moved word to ``change``, the delta for those that end with one."""
    old, new = (
        np.frombuffer(moves[name], layout.class_kind) for name in ("old", "new")
    )
    successor_args = (
        _counts(moves, len(old), "lengths"),
        theirs,
        _counts(moves, len(theirs)),
        layout.class_count,
    )
    delta = np.frombuffer(moves["change"]).reshape(layout.class_count, -1)
    return (
        delta
        + _build_count_matrix(new, *successor_args)
        - _build_count_matrix(old, *successor_args)
    )


def _propose_moves(
    links: DataFrame,
    classes: _ClassTable,
    layout: _ShardLayout,
    class_bigrams: np.ndarray,
    share: float,
    sweep: int,
) -> DataFrame:
    """Apply a random fraction (``share``) of the best moves and return each shard's updated ``classes``.

    ``offered`` is the total gain of all proposed moves, and ``taken`` the gain of those applied. Successors of the
    moved words are included for :func:`_compute_bigram_deltas`, since they may have moved too.
    """
    class_count = layout.class_count

    def propose_for_shard(
        move_filter: exchange.MoveFilter, row: dict, own: np.ndarray, theirs: np.ndarray
    ) -> pa.RecordBatch:
        links = _LinkRow(row)
        words = links.words
        lengths = links.lengths
        current_classes = own[links.words]
        candidates, contexts = map(
            np.concatenate, zip(*links.screened(move_filter, current_classes, theirs))
        )
        old = current_classes[candidates]
        best = current_classes[candidates]
        gains = np.zeros(len(candidates))
        for offset in range(0, len(candidates), _WORDS_AT_ONCE):
            chunk = slice(offset, offset + _WORDS_AT_ONCE)
            best[chunk], gains[chunk] = exchange.find_best_moves(
                contexts[chunk].astype(float), old[chunk], class_bigrams
            )
        block, offset = divmod(row["shard"], layout.slices)
        random_values = np.random.default_rng([sweep, block]).random(
            len(words) * layout.slices
        )[offset :: layout.slices]
        selected = (random_values[words[candidates]] < share) & (best != old)

        moved = candidates[selected]
        updated_classes = own[: len(words)].copy()
        updated_classes[words[moved]] = best[selected]
        delta = contexts[selected, class_count:].T @ (
            np.eye(class_count)[best[selected]] - np.eye(class_count)[old[selected]]
        )
        successors = concat_ranges(links.starts[2 * moved], lengths[2 * moved])
        return _single_row_batch(
            shard=row["shard"],
            classes=updated_classes,
            offered=gains.sum(),
            taken=gains[selected].sum(),
            change=delta[:-1] + np.diag(delta[-1]),
            old=old[selected],
            new=best[selected],
            lengths=_downcast_counts(lengths[2 * moved]),
            neighbours=np.frombuffer(row["neighbours"], layout.number_kind)[successors],
            counts=_downcast_counts(links.counts[successors]),
        )

    def propose_for_partition(rows: _RowsWithClasses) -> Iterator[pa.RecordBatch]:
        move_filter = exchange.MoveFilter(class_bigrams)
        for row in rows:
            yield propose_for_shard(move_filter, *row)

    return classes.map(links, propose_for_partition, _MOVES)
