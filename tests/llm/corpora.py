"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candleworks.llm.tables import TABLE_SCHEMAS
from tests.support import table

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "component_id",
    "score",
    "size",
    "weight",
    "pivots",
    "cut",
    "edges",
    "rest",
    "row",
    "shard",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "one",
    "One\vTWO",
    "one two",
    "É é   😀",
    "\0 \0\0",
    "x" * 5000,
)


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [
        f"{rng.choice(['w', 'W', 'é', 'ratherlongword'])}{rng.randrange(vocab_size)}"
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, original: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy with random word substitutions, insertions and deletions."""
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(2)] = words(
            rng, rng.randrange(len(edited) < 3, 2)
        )
    return edited


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents with sequential ids starting at 0."""
    return table(
        spark, "doc_id bigint, text string", list(enumerate(texts))
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'mine' as `{name}`" for name in CONFLICTING_COLUMNS))


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
    return component_ids


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"create view {name} as from '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()
