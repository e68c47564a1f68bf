"""Central log store: JSON Lines files partitioned by service and arrival date.

Each write gets its own subfolder within a partition and becomes visible once its marker exists in ``_committed``.
Reading one date therefore lists only that partition and ignores files left by failed writes.
"""

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sha1, when

from candleworks import storage
from candleworks.functions.times import UTC_JSON_OPTIONS
from candleworks.operators.logs import ARRIVAL_ORDER
from candleworks.operators.timeline import Timeline, position
from candleworks.sources.outputs import hash_token

_PARTITION_COLUMNS = ("service_folder", "log_date")
_STORAGE_SCHEMA = (
    "log_id bigint, received_at timestamp, service string, log_level string, message string, "
    "logged_time string, metadata_json string, service_folder string, log_date string, write string"
)


def service_folder(service: Column) -> Column:
    """Return a folder name for the service that is safe on any file system.

    Short lowercase names are used as is. Any other name, such as ``../x`` or one that differs only in case, is
    hashed. The log entries always retain the original name.
    """
    is_safe_name = service.rlike(r"\A[a-z][a-z0-9_-]{0,63}\z")
    return when(is_safe_name, service).otherwise(concat(lit("x."), sha1(service)))


class LogStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def append(self, entries_df: DataFrame, token: str) -> None:
        """Append normalized log entries. Writes are idempotent per ``token``."""
        if storage.glob(self.spark, self._marker(f"{hash_token(token)}/*")):
            return
        attempt_id = uuid.uuid4().hex[:8]
        output_df = entries_df.withColumns(
            {
                "service_folder": service_folder(col("service")),
                "write": lit(f"{hash_token(token)}-{attempt_id}"),
            }
        )
        # Rebalance to avoid small files while still splitting a skewed service/date partition across tasks.
        writer = (
            output_df.hint("rebalance", *map(col, _PARTITION_COLUMNS))
            .write.mode("append")
            .options(**UTC_JSON_OPTIONS)
        )
        writer.partitionBy(*_PARTITION_COLUMNS, "write").json(self.path)
        storage.leave_marker(
            self.spark, self._marker(f"{hash_token(token)}/{attempt_id}")
        )

    def read(self) -> DataFrame:
        """Read all committed entries, or return an empty DataFrame if the store does not exist yet."""
        return self._lines("*", "*")

    def scan(self, service: str, log_date: str | None = None) -> DataFrame:
        """Read a service's entries for one date (yyyyMMdd, default today in UTC) and add ``line_no``."""
        day = log_date or datetime.now(UTC).strftime("%Y%m%d")
        folder = (
            self.spark.sql("select 1").select(service_folder(lit(service))).first()[0]
        )
        entries_df = self._lines(folder, day if day.isdecimal() else "none").where(
            col("service") == service
        )
        return (
            Timeline.of(entries_df, ["service"], ARRIVAL_ORDER)
            .running(line_no=position())
            .rows
        )

    def _lines(self, folder: str, day: str) -> DataFrame:
        write_paths = storage.glob(
            self.spark, f"{self.path}/service_folder={folder}/log_date={day}/write=*"
        )
        markers = {
            path: self._marker(path.rpartition("=")[2].replace("-", "/"))
            for path in write_paths
        }
        existing_markers = {
            marker
            for marker in set(markers.values())
            if storage.exists(self.spark, marker)
        }
        paths = [path for path, marker in markers.items() if marker in existing_markers]
        reader = self.spark.read.schema(_STORAGE_SCHEMA).options(
            **UTC_JSON_OPTIONS, basePath=self.path
        )
        return (
            reader.json(paths)
            if paths
            else storage.create_empty_df(self.spark, _STORAGE_SCHEMA)
        ).drop("service_folder", "write")

    def _marker(self, name: str) -> str:
        return f"{self.path}/_committed/{name}"
