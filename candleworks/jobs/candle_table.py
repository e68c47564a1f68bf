"""A table of current candles, maintained by upserting batches of revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from candleworks.functions.intervals import storage_partition
from candleworks.operators.revisions import get_current_candles
from candleworks.schemas import CANDLE_SCHEMA, CANDLE_KEY, CANDLE_REVISIONS_SCHEMA
from candleworks.sources.outputs import BatchAppendTable, UpsertTable
from candleworks.storage import run_concurrently

_TABLE_SCHEMA = (
    f"symbol string, interval_code string, {CANDLE_SCHEMA}, revision bigint, inserted_load int, kept_load int, "
    "replaced_revision bigint"
)


class CandleTable:
    """Stores the highest revision of each candle, with the loads that inserted and last updated it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        partition = storage_partition("open_time", "interval_code")
        self._candles = UpsertTable(
            spark, f"{path}/candles", _TABLE_SCHEMA, CANDLE_KEY, partition=partition
        )
        self.quarantine = BatchAppendTable(
            spark, f"{path}/quarantine", CANDLE_REVISIONS_SCHEMA
        )

    def merge(self, revisions: DataFrame, load_no: int) -> DataFrame:
        """Insert new candles, update those with a higher incoming revision, and return the changed rows.

        Only changes are written, so reprocessing a load is idempotent.
        """
        changes, _ = run_concurrently(
            self.spark,
            lambda: self._candles.upsert(self._changes(revisions, load_no)),
            lambda: self.quarantine.append(
                revisions.where(isnull("open_time")), token=f"load-{load_no}"
            ),
        )
        return changes

    def read(self) -> DataFrame:
        return self._candles.read().drop("replaced_revision")

    def _changes(self, revisions: DataFrame, load_no: int) -> DataFrame:
        stored = self._candles.read_around(revisions)
        stored_revisions = stored.select(
            *CANDLE_KEY, "inserted_load", col("revision").alias("replaced_revision")
        )
        current_load = lit(load_no)
        return (
            get_current_candles(revisions)
            .join(stored_revisions, list(CANDLE_KEY), "left")
            .where(
                isnull("replaced_revision")
                | (col("revision") > col("replaced_revision"))
            )
            .withColumns(
                {
                    "inserted_load": coalesce("inserted_load", current_load),
                    "kept_load": current_load,
                }
            )
        )
