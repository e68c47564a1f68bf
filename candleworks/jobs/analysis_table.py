"""Incrementally maintain the results of an arbitrary analysis as candles arrive."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from candleworks.operators.revisions import get_latest_per_key
from candleworks.operators.skew import SkewAwareLookup
from candleworks.schemas import CANDLE_SCHEMA, RETRACTED
from candleworks.sources.outputs import UpsertTable
from candleworks.storage import checkpoint, create_empty_df

_MULTIPLICITY_COLUMN = "_copies"


class AnalysisTable:
    """Stores the current candles of each series, identified by ``keys``, and the results of a custom ``analysis``.

    The analysis always receives a batch DataFrame, so it may aggregate, filter or depend on order. The ``keys``
    present in its output define its *scope*: a result row must depend only on candles with the same values for
    those keys. Each batch recomputes the full history of the affected scopes, or the entire table if the output
    has none of the keys. Scopes are hash-partitioned into ``partitions`` folders for lookup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        analysis: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        revision_type: str = "bigint",
        partitions: int = 16,
    ):
        schema = ", ".join(
            [
                *(f"{key} string" for key in keys),
                CANDLE_SCHEMA,
                f"revision {revision_type}",
            ]
        )
        out_schema = analysis(create_empty_df(spark, schema)).schema.toNullable()
        self._analysis = analysis
        self._scope = [key for key in keys if key in out_schema.names]
        table = partial(
            UpsertTable,
            spark,
            partition=pmod(xxhash64(lit(0), *self._scope), lit(partitions)),
        )
        self._candles = table(f"{path}/candles", schema, [*keys, "open_time"])
        # Results may have no unique key, so each distinct row is stored with its occurrence count.
        self._results = table(
            f"{path}/results",
            f"{out_schema.toDDL()}, {_MULTIPLICITY_COLUMN} bigint",
            out_schema.names,
        )

    def merge(self, revisions: DataFrame, token: str) -> DataFrame:
        """Merge a batch of candle revisions and return a changelog of the results.

        The changelog contains new rows, plus obsolete rows with ``retracted`` set. A failed merge must be
        retried with the same ``token`` before the next merge.
        """
        incoming = checkpoint(
            get_latest_per_key(revisions, self._candles.keys, ["revision"])
        )
        stored, previous_results = self._in_touched_scopes(incoming, token)
        combined = incoming.withColumn("arriving", lit(True)).unionByName(
            stored, allowMissingColumns=True
        )
        current = checkpoint(
            get_latest_per_key(combined, self._candles.keys, ["revision"])
        )
        self._candles.upsert(current.where("arriving"), token)
        return self._replace(
            previous_results, self._analysis(current.select(*stored.columns)), token
        )

    def _in_touched_scopes(self, incoming: DataFrame, token: str) -> list[DataFrame]:
        """Read the stored candles and results in the scopes affected by the incoming batch."""
        tables = self._candles, self._results
        if not self._scope or self._candles.is_new(token):
            return [table.read(token) for table in tables]
        affected_scopes = SkewAwareLookup(
            incoming.select(*self._scope).distinct(), self._scope
        )
        return [
            affected_scopes.join(
                table.read_around(affected_scopes.table, token), "left_semi"
            )
            for table in tables
        ]

    def _replace(
        self, previous_results: DataFrame, results: DataFrame, token: str
    ) -> DataFrame:
        new_count = count_if(isnull(_MULTIPLICITY_COLUMN))
        old_count = zeroifnull(F.sum(_MULTIPLICITY_COLUMN))
        grouped = results.unionByName(
            previous_results, allowMissingColumns=True
        ).groupBy(*results.columns)
        changes = grouped.agg(
            new_count.alias(_MULTIPLICITY_COLUMN),
            (new_count - old_count).alias("_gain"),
        ).where("_gain != 0")
        changes = checkpoint(changes)
        self._results.upsert(changes, token)
        retraction_flags = array_repeat(col("_gain") < 0, F.abs("_gain").cast("int"))
        return changes.select(
            *results.columns, explode(retraction_flags).alias(RETRACTED)
        )


def materialize_changelog(changes: DataFrame) -> DataFrame:
    """Reconstruct the current results from a sink's full changelog by applying its retractions."""
    inserts, retractions = (
        changes.where(col(RETRACTED) == flag).drop(RETRACTED) for flag in (False, True)
    )
    return inserts.exceptAll(retractions)
