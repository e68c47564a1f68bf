"""Hot key detection and skew-aware lookup joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from candleworks.settings import BROADCAST_BYTES, HOT_KEY_ROWS, get_shuffle_partitions
from candleworks.storage import checkpoint

# Sampled rows per task-sized split of a key; the resulting size estimates have an error of about 10%.
SAMPLES_PER_SPLIT = 100

# Splits per shuffle partition, so that a few splits hashing to the same partition do not overload it.
SPLITS_PER_PARTITION = 4

_KEY_HASH_COL = "_key_hash"
_SALT_COL = "_salt"
_NUM_SPLITS_COL = "_shares"
_ROW_OVERHEAD_BYTES = 32


def estimate_split_size(df: DataFrame, keys: Sequence[str]) -> int | None:
    """Return the target rows per split of a hot key, or None if no single key overfills a shuffle partition.

    Split size grows with the table, so the number of splits is bounded by the partition count, not the data volume.
    """
    hot_key_threshold = HOT_KEY_ROWS.of(df.sparkSession)
    total_rows, max_key_rows = (
        _estimate_key_counts(df, keys, hot_key_threshold)
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    rows_per_partition = max(
        hot_key_threshold, (total_rows or 0) / get_shuffle_partitions(df.sparkSession)
    )
    return (
        math.ceil(rows_per_partition / SPLITS_PER_PARTITION)
        if (max_key_rows or 0) > rows_per_partition
        else None
    )


def sample_for_splits(df: DataFrame, split_size: int) -> tuple[DataFrame, int]:
    """Return a sample for choosing split boundaries, and the expected sample count per ``split_size`` input rows."""
    samples_per_split = min(SAMPLES_PER_SPLIT, split_size)
    return df.sample(fraction=samples_per_split / split_size, seed=0), samples_per_split


class SkewAwareLookup:
    """A lookup table with few rows per key, prepared for joins to fact tables in which any key may be hot.

    The table is materialized once and its size is estimated. If it fits the broadcast threshold, the facts are
    not shuffled. Otherwise the fact rows of each hot key are salted across several tasks, and only the lookup
    rows for those keys are replicated.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = checkpoint(table)
        self.keys = list(keys)
        row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
        table_bytes = self.table.agg(F.sum(row_bytes)).first()[0] or 0
        self.fits_broadcast = table_bytes <= BROADCAST_BYTES.of(table.sparkSession)

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Return the equivalent of ``facts.join(table, keys, how)`` for inner, left, left_semi and left_anti joins."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot make a {how!r} join")
        if self.fits_broadcast:
            return facts.join(broadcast(self.table), self.keys, how)
        split_size = estimate_split_size(facts, self.keys)
        if split_size is None:
            return facts.join(self.table.hint("merge"), self.keys, how)
        return self._salted_join(facts, split_size, how)

    def _salted_join(self, facts: DataFrame, split_size: int, how: str) -> DataFrame:
        # Identify hot keys by hash so that null keys can be salted too. Each hot key spans more than one split,
        # so there are at most a few per shuffle partition, which is safe to broadcast.
        key_hash = xxhash64(*self.keys).alias(_KEY_HASH_COL)
        counts = _estimate_key_counts(facts, self.keys, split_size).where(
            col("count") > split_size
        )
        hot_keys = broadcast(
            checkpoint(
                counts.groupBy(key_hash).agg(
                    ceil(F.sum("count") / split_size).alias(_NUM_SPLITS_COL)
                )
            )
        )

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                df.select("*", key_hash)
                .join(hot_keys, _KEY_HASH_COL, "left")
                .select(*df.columns, salt.alias(_SALT_COL))
            )

        num_splits = coalesce(_NUM_SPLITS_COL, lit(1))
        # Derive the salt from the row's content so that a retried task sends it to the same partition.
        row_hash = xxhash64(
            *(
                name
                for name, dtype in facts.dtypes
                if "map<" not in dtype and dtype != "binary"
            )
        )
        replicated = add_salt(
            self.table, explode(sequence(lit(0), num_splits - 1))
        ).hint("merge")
        return (
            add_salt(facts, pmod(row_hash, num_splits))
            .join(replicated, [*self.keys, _SALT_COL], how)
            .drop(_SALT_COL)
        )


def lookup_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a lookup table that is used only once; see :class:`SkewAwareLookup`."""
    return SkewAwareLookup(table, keys).join(facts, how)


def _estimate_key_counts(
    df: DataFrame, keys: Sequence[str], split_size: int
) -> DataFrame:
    sample, samples_per_split = sample_for_splits(df.select(*keys), split_size)
    return sample.groupBy(*keys).agg(
        (count("*") * (split_size / samples_per_split)).alias("count")
    )
