"""Parquet output tables that allow failed writes to be retried safely.

Each write goes to its own subfolder and is committed once Spark creates the ``_SUCCESS`` marker there.
Nothing is overwritten, renamed or deleted, so an interrupted write never corrupts existing data. Each
table supports only one writer at a time.
"""

import hashlib
import uuid
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit, max_by, split
from pyspark.sql.types import StructType

from candleworks import storage

_VERSION = "_version"
_PART = "table_part"


class Batch(NamedTuple):
    number: int
    token_digest: str
    path: str


class BatchAppendTable:
    """Append-only table written in batches. A ``token`` identifies a batch, and writing it again is a no-op."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self._known: dict[int, Batch] = {}

    def batches(self, before: str | None = None) -> list[Batch]:
        """List committed batches, oldest first, optionally only those preceding the batch with token ``before``."""
        # After the initial listing, look up only the next batch number so long-running jobs do not slow down.
        while new_batches := self._list(
            f"{max(self._known) + 1:010d}" if self._known else "*"
        ):
            self._remember(new_batches)
        stop_digest = None if before is None else hash_token(before)
        return list(
            takewhile(
                lambda batch: batch.token_digest != stop_digest,
                sorted(self._known.values()),
            )
        )

    def find(self, token: str | None) -> Batch | None:
        token_digest = None if token is None else hash_token(token)
        return next(
            (batch for batch in self.batches() if batch.token_digest == token_digest),
            None,
        )

    def append(
        self, df: DataFrame, token: str | None = None, number: int | None = None
    ) -> Batch:
        """Append ``df``, projected to the table's columns. If given, ``number`` must exceed all earlier numbers."""
        if existing_batch := self.find(token):
            return existing_batch
        attempt_id = uuid.uuid4().hex
        number = len(self._known) if number is None else number
        token_digest = hash_token(attempt_id if token is None else token)
        batch = Batch(
            number,
            token_digest,
            f"{self.path}/batch-{number:010d}-{token_digest}-{attempt_id[:8]}",
        )
        writer = df.select(*StructType.fromDDL(self.schema).names).write.partitionBy(
            self.partition_by
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            batch.path
        )
        self._remember([batch])
        return batch

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            batch.path for batch in (self.batches() if batches is None else batches)
        ]
        if not paths:
            return storage.create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def latest(self, before: str | None = None) -> DataFrame:
        """Read the latest batch, for tables where each batch is a full snapshot."""
        return self.read(self.batches(before)[-1:])

    def _remember(self, batches: Sequence[Batch]) -> None:
        """Cache batches using copy-on-write, since another thread may read the table while a stream writes to it."""
        self._known = self._known | {batch.number: batch for batch in batches}

    def _list(self, number_pattern: str) -> list[Batch]:
        batches = []
        for marker in storage.glob(
            self.spark, f"{self.path}/batch-{number_pattern}-*/_SUCCESS"
        ):
            path = marker.removesuffix("/_SUCCESS")
            _, number, token_digest, _ = path.rsplit("-", 3)
            batches.append(Batch(int(number), token_digest, path))
        return batches


class UpsertTable:
    """Merge-on-read table with one row per key that stores only changed rows.

    Reads return the latest row per key. Every ``fan_in`` upserts are also compacted into one batch, as are every
    ``fan_in`` compacted batches, and so on. This tiered compaction keeps read and write amplification low.

    If ``partition`` is given (an integer expression that is constant per key), each batch is partitioned by it and
    :meth:`read_around` can prune partitions. ``fan_in`` and ``partition`` must not change once the table exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        fan_in: int = 16,
        partition: Column | None = None,
    ):
        if fan_in < 2:
            raise ValueError(f"at least 2 batches are merged at a time, got {fan_in}")
        self.spark = spark
        self.keys = list(keys)
        self.fan_in = fan_in
        self._is_partitioned = partition is not None
        self._schema = f"{schema}, {_VERSION} bigint"
        self._partition = (partition if self._is_partitioned else lit(0)).cast("long")
        self._changes = BatchAppendTable(
            spark, f"{path}/changes", f"{self._schema}, {_PART} bigint", [_PART]
        )
        self._merged = BatchAppendTable(
            spark, f"{path}/merged", f"{self._schema}, {_PART} bigint", [_PART]
        )

    def is_new(self, before: str | None = None) -> bool:
        """Return whether the table has no upserts, or none preceding the upsert with token ``before``."""
        return not self._changes.batches(before)

    def upsert(self, df: DataFrame, token: str | None = None) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return its rows as stored."""
        version = len(self._changes.batches(token))
        self._changes.append(
            self._laid_out(df.withColumn(_VERSION, lit(version).cast("long"))), token
        )
        if (span := self._span(version)) > 1:
            compacted_df = self._resolve(self._batches(version + 1 - span, version))
            self._merged.append(
                self._laid_out(compacted_df), token=str(version), number=version
            )
        return self.written_by(token)

    def written_by(self, token: str | None = None) -> DataFrame:
        """Read the rows written by the upsert with ``token``, defaulting to the latest upsert."""
        return self._resolve(
            [self._changes.find(token) or self._changes.batches()[-1]]
        ).drop(_VERSION)

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the upsert with token ``before`` so it can be retried."""
        return self._resolve(self._batches_before(before)).drop(_VERSION)

    def read_around(
        self, df: DataFrame, before: str | None = None, spanning: Sequence[str] = ()
    ) -> DataFrame:
        """Like :meth:`read`, but pruned to the partitions that the rows of ``df`` map to.

        With ``spanning``, group ``df`` by those columns and read each group's full min-to-max partition range.
        """
        batches = self._batches_before(before)
        partition_paths = [
            path
            for batch in batches
            for path in storage.glob(self.spark, f"{batch.path}/{_PART}=*")
        ]
        if not partition_paths:
            return self.read(before)
        ranges_df = df.groupBy(*(spanning or [self._partition])).agg(
            F.min(self._partition).alias("first"), F.max(self._partition).alias("last")
        )
        stored_values = split(
            lit(",".join({_parse_partition_value(path) for path in partition_paths})),
            ",",
        )
        values_in_range = F.filter(
            stored_values, lambda x: x.cast("long").between(col("first"), col("last"))
        )
        selected_values = set(
            ranges_df.select(explode(values_in_range).alias(_PART))
            .agg(collect_set(_PART))
            .first()[0]
        )
        return self._resolve(
            batches,
            [
                path
                for path in partition_paths
                if _parse_partition_value(path) in selected_values
            ],
        ).drop(_VERSION)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Add the partition column. Rebalancing gives small partitions one file and splits large ones across tasks."""
        output_df = df.withColumn(_PART, self._partition)
        return (
            output_df.hint("rebalance", col(_PART))
            if self._is_partitioned
            else output_df
        )

    def _span(self, version: int) -> int:
        """Return the number of versions covered by the compacted batch ending at ``version``."""
        span = 1
        while (version + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        return span

    def _batches_before(self, token: str | None) -> list[Batch]:
        return self._batches(0, len(self._changes.batches(token)) - 1)

    def _batches(self, first_version: int, last_version: int) -> list[Batch]:
        """Return the fewest batches that cover the inclusive version range."""
        changes = self._changes.batches()
        compacted = {batch.number: batch for batch in self._merged.batches()}
        batches = []
        while last_version >= first_version:
            batches.append(compacted.get(last_version, changes[last_version]))
            last_version -= self._span(last_version) if last_version in compacted else 1
        return batches

    def _resolve(
        self, batches: Sequence[Batch], partition_paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the latest row per key in ``batches``, optionally reading only ``partition_paths``."""
        paths = (
            [batch.path for batch in batches]
            if partition_paths is None
            else partition_paths
        )
        if not paths:
            return storage.create_empty_df(self.spark, self._schema)
        df = self.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )
        if len(batches) == 1:
            return df
        latest_exprs = (
            max_by(name, _VERSION).alias(name)
            for name in df.columns
            if name not in self.keys
        )
        return df.groupBy(*self.keys).agg(*latest_exprs).select(*df.columns)


def save(df: DataFrame, path: str, token: str | None = None) -> DataFrame:
    """Append ``df`` as a batch to the table at ``path`` and return its rows as stored."""
    table = BatchAppendTable(df.sparkSession, path, df.schema.toNullable().toDDL())
    return table.read([table.append(df, token)])


def hash_token(token: str) -> str:
    """Hash an idempotency token for use in a file name."""
    return hashlib.sha256(token.encode()).hexdigest()[:20]


def _parse_partition_value(partition_path: str) -> str:
    return partition_path.rpartition("=")[2]
