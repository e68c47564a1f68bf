"""Test helpers for building small tables and comparing results with DuckDB."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candleworks import settings
from candleworks.schemas import CANDLE_REVISIONS_SCHEMA, TABLE_SCHEMAS
from candleworks.session import LOCAL_MODE_CONF, build_session

START = datetime(2024, 1, 1, tzinfo=UTC)

FORCE_SKEW_HANDLING_CONF = {
    settings.HOT_KEY_ROWS.key: 2,
    settings.BROADCAST_BYTES.key: 1,
}

# Tests run each piece of generated code once, so JIT compilation beyond C1 is not worth the cost.
_TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def create_local_session(tmp_dir: Path) -> SparkSession:
    """Create a local session in a time zone far from UTC, with daylight saving, to expose time zone dependencies."""
    spark = build_session(
        "candleworks-tests",
        {
            **LOCAL_MODE_CONF,
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _TEST_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def configured(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def running_together(
    spark: SparkSession,
    queries: Iterable[Callable],
    data_dir: str,
    values: Mapping[str, object],
) -> Iterator[dict[Callable, Future]]:
    """Run queries concurrently in separate sessions and yield their futures, keyed by query.

    A single small query cannot saturate the available cores.
    """

    def run_query(query: Callable) -> pa.Table:
        session = spark.newSession()
        with configured(session, values):
            return query(session, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    try:
        yield {query: pool.submit(run_query, query) for query in queries}
    finally:
        pool.shutdown(cancel_futures=True)


def at(minutes: float = 0, seconds: float = 0, days: float = 0) -> datetime:
    return START + timedelta(days=days, minutes=minutes, seconds=seconds)


def make_arrow_table(schema: str, rows: Sequence[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, schema: str, rows: Sequence[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_candle_revision(
    minute: float, close: float | None, revision: int = 0, **overrides
) -> dict:
    """Build a revision of a one-minute candle, received at the end of its interval."""
    return {
        "revision": revision,
        "symbol": "AAA",
        "interval_code": "1m",
        "open_time": at(minute),
        "close_price": close,
        "received_at": at(minute + 1),
        **overrides,
    }


def make_candle_series(
    spark: SparkSession, closes: Sequence[float | None]
) -> DataFrame:
    revisions = [
        make_candle_revision(minute, close, minute)
        for minute, close in enumerate(closes)
    ]
    return table(spark, CANDLE_REVISIONS_SCHEMA, revisions)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC.

    Float columns come last in the sort key because they may differ in the last digit.
    """
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    sort_indices = sorted(
        range(result.num_columns),
        key=lambda i: pa.types.is_floating(result.field(i).type),
    )
    rows = zip(*(column.to_pylist() for column in result.columns))
    return sorted(
        rows,
        key=lambda row: [(0,) if row[i] is None else (1, row[i]) for i in sort_indices],
    )


def collect_column_values(
    df: DataFrame, column: str, order_by: str = "open_time"
) -> list:
    return [value for _, value in collect_sorted_rows(df, order_by, column)]


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"create view {name} as from '{files}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order.

    Floats must match within a relative tolerance of 1e-9, or 1e-12 times the largest absolute float in the expected row.
    """
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert _layout(actual) == _layout(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        abs_tol = 1e-12 * max(
            (abs(value) for value in expected_row if isinstance(value, float)),
            default=0,
        )
        assert all(
            _values_match(left, right, abs_tol)
            for left, right in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _layout(result: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in result.schema]


def _values_match(left: object, right: object, abs_tol: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=abs_tol)
    return left == right
