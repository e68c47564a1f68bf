"""Detection of the most frequent hashed keys (heavy hitters) in a corpus before they are shuffled.

The list is only a performance hint that identifies hot keys to split or avoid. It never affects results.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from candleworks.llm.tables import top_k_count_threshold, stage
from candleworks.llm.tasks import KeyIndex, text_batches

MAX_KEYS = 1 << 16

# A key that makes up a significant share of the corpus repeats within single batches, so rarer keys are skipped.
_MIN_COUNT_PER_BATCH = 3


class FrequentKeys:
    """At most ``MAX_KEYS`` 64-bit keys with lower bounds on their counts."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self._index, self._counts = KeyIndex(keys), counts

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each key, or zero if it is not in the index."""
        counts = np.zeros(len(keys), np.int64)
        found, positions = self._index.find(keys)
        counts[found] = self._counts[positions]
        return counts


def find_frequent_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray], at_least: int = 1
) -> FrequentKeys:
    """Find the most frequent keys that ``extract_keys`` returns for the ``text`` column, in one pass over all rows."""

    def count_batch_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            keys, counts = np.unique(extract_keys(batch["text"]), return_counts=True)
            is_frequent = counts >= _MIN_COUNT_PER_BATCH
            yield pa.record_batch(
                {"key": keys[is_frequent].view(np.int64), "count": counts[is_frequent]}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_batch_keys, "key bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("key")
        .agg(F.sum("count").alias("count"))
        .where(col("count") >= at_least)
    )
    totals = stage(totals, "recurring-keys")
    top_keys = totals.where(
        col("count") >= top_k_count_threshold(totals, MAX_KEYS)
    ).toArrow()
    return FrequentKeys(
        top_keys["key"].to_numpy().view(np.uint64), top_keys["count"].to_numpy()
    )
