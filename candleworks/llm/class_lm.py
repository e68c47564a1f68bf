"""A class-based bigram language model: P(word | previous word) = P(class | previous class) * P(word | class).

All counts cover the full training corpus, and the exchange algorithm clusters every word by its own contexts (see
``word_classes``). It is initialized from a clustering of *units*: each frequent word is its own unit, and the other
words are grouped by byte suffix. An unknown word gets the most common final class among the words of its unit. The
vocabulary is unbounded: it remains a DataFrame, only its head (the most frequent words) is broadcast, and every word
keeps its own class and exact count.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    floor,
    inline,
    length,
    lit,
    log10,
    spark_partition_id,
    struct,
)

from candleworks.llm import exchange, word_classes
from candleworks.llm.tables import top_k_count_threshold, stage, select_unique_documents
from candleworks.llm.tasks import (
    BroadcastValue,
    list_array,
    lengths_to_offsets,
    iter_batch_slices,
    text_batches,
)
from candleworks.llm.words import Words
from candleworks.operators.skew import lookup_join

# Absolute discount: subtracted from each word's count and reserved for the unknown words of its class.
DISCOUNT = 0.5

# Prior strength, in tokens per class, for smoothing transitions towards the overall class distribution.
_PRIOR_TOKENS = 16

_SUFFIX_BYTES = 3
_MAX_HEAD_WORD_LENGTH = 64
_BATCH_BYTES = 4 << 20
_TASKS_PER_MERGE = 1024

_PAIR_COUNTS_SCHEMA = "unit int, counts binary"
_HEAD_SUMS_SCHEMA = (
    "doc_id bigint, n_known bigint, log_counts double, emissions double, classes binary,"
    " others array<struct<word: binary, place: int>>"
)
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, score double"
)


@dataclass(frozen=True)
class UnitVocabulary:
    """Maps words to unit ids: 0 is end-of-text, followed by frequent words, common suffixes and a catch-all unit."""

    head: pa.Array
    frequent_words: int
    endings: pa.Array

    def __len__(self) -> int:
        return self.frequent_words + len(self.endings) + 2

    def ranks(self, tokens: pa.Array, top_k: int | None = None) -> np.ndarray:
        """Return each token's index in the head (limited to its first ``top_k`` words if given), or -1 if absent."""
        return pc.index_in(tokens, self.head[:top_k]).fill_null(-1).to_numpy()

    def of(self, words: Words, ranks: np.ndarray) -> np.ndarray:
        suffix_ids = (
            pc.index_in(_extract_suffixes(words), self.endings)
            .fill_null(len(self.endings))
            .to_numpy()
        )
        return 1 + np.where(
            (ranks >= 0) & (ranks < self.frequent_words),
            ranks,
            self.frequent_words + suffix_ids,
        )


@dataclass(frozen=True)
class Probabilities:
    """The bounded-size model parameters. Transitions and emissions are stored as log10 values, indexed by class."""

    units: UnitVocabulary
    head_counts: np.ndarray
    head_classes: np.ndarray
    texts: int
    # The class assigned to an unknown word, indexed by unit.
    unit_classes: np.ndarray
    transitions: np.ndarray
    # Emission probability: a word's discounted count (or its class's ``unknown`` count) / the class's ``tokens``.
    unknown: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    probabilities: Probabilities
    # The ``word``, ``count`` and ``word_class`` of every word not in the head.
    tail: DataFrame
    train_tokens: int
    distinct_tokens: int


def train(
    documents_df: DataFrame,
    classes: int = 48,
    frequent_words: int = 1024,
    endings: int = 1024,
    head_words: int = 1 << 18,
) -> ClassModel:
    """Train a model on the ``text`` of every row.

    Words are split on ASCII whitespace with A-Z lowercased, and every text, even a null or empty one, is terminated
    by an end token. ``head_words`` limits the broadcast size, not the model size. ``frequent_words`` and ``endings``
    only determine the initial classes and the classes of unknown words.
    """
    if classes < 2 or head_words < frequent_words:
        raise ValueError(
            "a model needs two classes or more, and a head that holds the frequent words"
        )
    texts_df = documents_df.select("text")
    partial_counts_df = texts_df.mapInArrow(
        _count_words, "word binary, ending bigint, count bigint"
    )
    vocab_df = stage(
        partial_counts_df.groupBy("word", "ending").agg(F.sum("count").alias("count")),
        "vocabulary",
    )
    short_words_df = vocab_df.where(length("word") <= _MAX_HEAD_WORD_LENGTH)
    is_frequent, in_head = (
        (length("word") <= _MAX_HEAD_WORD_LENGTH)
        & (col("count") >= top_k_count_threshold(short_words_df, top_k))
        for top_k in (frequent_words, head_words)
    )
    top_words = _collect_sorted_by_count(vocab_df.where(is_frequent))

    by_suffix = vocab_df.where(~is_frequent).groupBy("ending")
    suffix_counts_df = by_suffix.agg(
        F.sum("count").alias("tokens"), count("*").alias("words")
    )
    top_suffixes = (
        suffix_counts_df.orderBy(desc("tokens"), "ending").limit(endings).toArrow()
    )
    units = UnitVocabulary(
        top_words["word"].combine_chunks(),
        len(top_words),
        top_suffixes["ending"].combine_chunks(),
    )

    initial_df = stage(
        _assign_unit_classes(
            vocab_df,
            units,
            exchange.cluster_units(_count_unit_bigrams(texts_df, units), classes),
        ),
        "first-classes",
    )
    assignments_df, class_bigrams = word_classes.cluster_words(
        texts_df, initial_df, classes
    )
    clustered_df = stage(
        initial_df.drop("word_class")
        .join(assignments_df.hint("merge"), "key")
        .drop("key"),
        "classed-vocabulary",
    )
    member_counts = np.zeros((len(units), classes))
    for unit, word_class, num_words in (
        clustered_df.groupBy("unit", "word_class").count().collect()
    ):
        member_counts[unit, word_class] = num_words

    head_df, tail_df = (
        clustered_df.where(condition).select("word", "count", "word_class")
        for condition in (in_head, ~in_head)
    )
    probabilities = _estimate_probabilities(
        units, _collect_sorted_by_count(head_df), class_bigrams, member_counts
    )
    return ClassModel(
        probabilities,
        tail_df,
        int(class_bigrams.sum()),
        int(member_counts.sum()) + bool(class_bigrams.any()),
    )


def score(documents_df: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, the log10 probability ``score`` and ``perplexity`` for each ``doc_id``,
    along with the ``base_score`` of an add-one unigram baseline.

    A null or empty text consists of only the end token. Rows with a null id are dropped, duplicate ids are resolved
    by keeping the lexicographically greatest text, and other columns are ignored.
    """
    broadcast_model = BroadcastValue(documents_df.sparkSession, model.probabilities)

    def score_head_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probabilities = broadcast_model.load()
        for batch in text_batches(batches, _BATCH_BYTES):
            yield _compute_head_sums(batch, probabilities)

    def finalize_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probabilities = broadcast_model.load()
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["classes"]):
                yield _score_batch(batch[batch_slice], probabilities)

    partial_df = stage(
        select_unique_documents(documents_df).mapInArrow(
            score_head_words, _HEAD_SUMS_SCHEMA
        ),
        "partial-scores",
    )
    matched_df = lookup_join(
        partial_df.select("doc_id", inline("others")), model.tail, ["word"]
    )
    tail_words_df = matched_df.groupBy("doc_id").agg(
        collect_list(struct("place", "word_class", "count")).alias("in_tail")
    )
    scores_df = (
        partial_df.drop("others")
        .join(tail_words_df.hint("merge"), "doc_id", "left")
        .mapInArrow(finalize_scores, _SCORES_SCHEMA)
    )
    base_score = col("log_counts") - col("n_tokens") * log10(
        lit(model.train_tokens + model.distinct_tokens + 1)
    )
    perplexity = F.pow(10, -col("score") / col("n_tokens"))
    return scores_df.withColumns(
        {"perplexity": perplexity, "base_score": base_score}
    ).drop("log_counts")


def _collect_sorted_by_count(words_df: DataFrame) -> pa.Table:
    return words_df.toArrow().sort_by([("count", "descending"), ("word", "ascending")])


def _assign_unit_classes(
    vocab_df: DataFrame, units: UnitVocabulary, unit_classes: np.ndarray
) -> DataFrame:
    """Annotate each word with its hash key, its unit and that unit's class."""

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.listed(batch["word"])
            unit_ids = units.of(words, units.ranks(batch["word"])).astype(np.int64)
            new_columns = {
                "key": words.hashes().view(np.int64),
                "unit": unit_ids,
                "word_class": unit_classes[unit_ids],
            }
            yield pa.record_batch(
                {"word": batch["word"], "count": batch["count"], **new_columns}
            )

    return vocab_df.mapInArrow(
        assign_classes,
        "word binary, count bigint, key bigint, unit bigint, word_class bigint",
    )


def _extract_suffixes(words: Words) -> pa.Array:
    return pa.array(words.tails(_SUFFIX_BYTES).view(np.int64))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, _BATCH_BYTES):
        words, counts = pc.value_counts(Words.of(batch["text"]).spelled()).flatten()
        yield pa.record_batch(
            {
                "word": words,
                "ending": _extract_suffixes(Words.listed(words)),
                "count": counts,
            }
        )


def _count_unit_bigrams(texts_df: DataFrame, units: UnitVocabulary) -> np.ndarray:
    """Return the unit bigram count matrix. Each task builds a local matrix, and these are merged by row."""
    broadcast_units = BroadcastValue(texts_df.sparkSession, units)
    num_units = len(units)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_vocab = broadcast_units.load()
        local_counts = np.zeros(num_units * num_units, np.int64)
        for batch in text_batches(batches):
            words = Words.of(batch["text"])
            ranks = unit_vocab.ranks(words.spelled(), unit_vocab.frequent_words)
            unit_ids = np.insert(
                unit_vocab.of(words, ranks).astype(np.int64), words.offsets[1:], 0
            )
            np.add.at(local_counts, np.roll(unit_ids, 1) * num_units + unit_ids, 1)
        yield _pack_count_rows(
            dict(enumerate(local_counts.reshape(num_units, num_units)))
        )

    def merge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(num_units, np.int64))
        for batch in batches:
            _accumulate_count_rows(rows, batch)
        yield _pack_count_rows(rows)

    task_counts_df = texts_df.mapInArrow(count_bigrams, _PAIR_COUNTS_SCHEMA)
    merge_group = floor(spark_partition_id() / _TASKS_PER_MERGE)
    partial_df = task_counts_df.repartition("unit", merge_group).mapInArrow(
        merge_rows, _PAIR_COUNTS_SCHEMA
    )
    bigram_counts = np.zeros((num_units, num_units))
    for batch in (
        partial_df.repartition("unit")
        .mapInArrow(merge_rows, _PAIR_COUNTS_SCHEMA)
        .toArrow()
        .to_batches()
    ):
        _accumulate_count_rows(bigram_counts, batch)
    return bigram_counts


def _pack_count_rows(rows: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    """Serialize the non-zero rows, each using the smallest integer type that fits its counts."""
    nonzero_units = [unit for unit, row in rows.items() if row.any()]
    packed = [
        rows[unit].astype(np.min_scalar_type(rows[unit].max())).tobytes()
        for unit in nonzero_units
    ]
    return pa.record_batch(
        {
            "unit": pa.array(nonzero_units, pa.int32()),
            "counts": pa.array(packed, pa.binary()),
        }
    )


def _accumulate_count_rows(
    rows: Mapping[int, np.ndarray] | np.ndarray, batch: pa.RecordBatch
) -> None:
    for unit, packed in zip(batch["unit"].to_pylist(), batch["counts"].to_pylist()):
        rows[unit] += np.frombuffer(
            packed, f"u{len(packed) // len(rows[unit])}"
        ).astype(np.int64)


def _estimate_probabilities(
    units: UnitVocabulary,
    head: pa.Table,
    class_bigrams: np.ndarray,
    member_counts: np.ndarray,
) -> Probabilities:
    """Estimate smoothed model parameters. ``member_counts`` holds the number of distinct words per unit and class."""
    num_classes = len(class_bigrams)
    class_dtype = np.min_scalar_type(len(class_bigrams))
    # Units with no words fall back to the class distribution of the whole vocabulary.
    votes = np.where(
        member_counts.any(axis=1, keepdims=True),
        member_counts,
        member_counts.sum(axis=0),
    )
    token_counts = class_bigrams.sum(axis=1)
    smoothed_counts = (
        class_bigrams
        + _PRIOR_TOKENS * num_classes * (token_counts + 1) / (token_counts + 1).sum()
    )
    # One pseudo-count per class gives unknown words a non-zero probability. The end token has a dedicated class.
    emission_totals = np.append(1, token_counts[1:] + 1)
    return Probabilities(
        replace(units, head=head["word"].combine_chunks()),
        head_counts=head["count"].to_numpy(),
        head_classes=head["word_class"].to_numpy().astype(class_dtype),
        texts=int(token_counts[0]),
        unit_classes=(1 + votes[:, 1:].argmax(axis=1)).astype(class_dtype),
        transitions=np.log10(
            smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        ),
        unknown=np.log10(DISCOUNT * member_counts.sum(axis=0) + 1),
        tokens=np.log10(emission_totals),
    )


def _compute_head_sums(batch: pa.RecordBatch, model: Probabilities) -> pa.RecordBatch:
    """Compute token classes and partial scores, treating all words outside the head as unknown.

    ``others`` lists those words so that a later join can correct them. ``emissions`` is the log-probability gain of
    the head words relative to unknown words of the same classes.
    """
    words = Words.of(batch["text"])
    tokens = words.spelled()
    text_indices = words.text_numbers
    num_rows = batch.num_rows
    ranks = model.units.ranks(tokens)
    in_head = ranks >= 0
    non_head_indices = np.flatnonzero(ranks < 0)
    classes = np.empty(len(ranks), model.unit_classes.dtype)
    non_head_tokens = tokens.take(non_head_indices)
    classes[non_head_indices] = model.unit_classes[
        model.units.of(Words.listed(non_head_tokens), ranks[non_head_indices])
    ]
    classes[in_head], counts = (
        model.head_classes[ranks[in_head]],
        model.head_counts[ranks[in_head]],
    )
    emissions = np.log10(counts - DISCOUNT) - model.unknown[classes[in_head]]

    classes_by_text = np.split(
        np.insert(classes, words.offsets[1:], 0),
        lengths_to_offsets(words.counts + 1)[1:-1],
    )
    positions = (
        non_head_indices - words.offsets[text_indices[non_head_indices]]
    ).astype(np.int32)
    non_head_entries = pa.StructArray.from_arrays(
        [non_head_tokens, positions], ["word", "place"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_known": np.bincount(text_indices[in_head], minlength=num_rows)
            + (model.texts > 0),
            "log_counts": np.bincount(
                text_indices[in_head], np.log10(counts + 1), num_rows
            )
            + np.log10(model.texts + 1),
            "emissions": np.bincount(text_indices[in_head], emissions, num_rows).astype(
                float
            ),
            "classes": pa.array(
                [text_classes.tobytes() for text_classes in classes_by_text],
                pa.binary(),
            ),
            "others": list_array(
                np.searchsorted(non_head_indices, words.offsets), non_head_entries
            ),
        }
    )


def _score_batch(batch: pa.RecordBatch, model: Probabilities) -> pa.RecordBatch:
    """Assign the ``in_tail`` words their trained classes and compute each document's total score."""
    class_dtype = model.unit_classes.dtype
    num_rows = batch.num_rows
    classes = np.frombuffer(b"".join(batch["classes"].to_pylist()), class_dtype).copy()
    offsets = lengths_to_offsets(
        pc.binary_length(batch["classes"]).to_numpy() // class_dtype.itemsize
    )
    num_tail_words = pc.list_value_length(batch["in_tail"]).fill_null(0).to_numpy()
    positions, tail_classes, counts = (
        column.to_numpy() for column in batch["in_tail"].flatten().flatten()
    )
    positions = positions + np.repeat(offsets[:-1], num_tail_words)
    classes[positions] = tail_classes

    log_probs = (model.transitions + model.unknown - model.tokens)[
        np.roll(classes, 1), classes
    ]
    log_probs[positions] += np.log10(counts - DISCOUNT) - model.unknown[tail_classes]
    log_counts = np.bincount(positions, np.log10(counts + 1), len(classes))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": batch["n_known"].to_numpy() + num_tail_words,
            "log_counts": batch["log_counts"].to_numpy()
            + np.add.reduceat(log_counts, offsets[:num_rows]),
            "score": batch["emissions"].to_numpy()
            + np.add.reduceat(log_probs, offsets[:num_rows]),
        }
    )
