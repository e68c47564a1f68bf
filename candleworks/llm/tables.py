"""Corpus table schemas and DataFrame helpers shared by several operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    isnotnull,
    lit,
    log,
    max_by,
    struct,
    xxhash64,
)

from candleworks import storage

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` using the schema of its files, including any extra columns."""
    if name not in TABLE_SCHEMAS:
        raise ValueError(
            f"{name!r} is none of the corpus tables {sorted(TABLE_SCHEMAS)}"
        )
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage. Unlike a checkpoint, it is compact and allows column pruning.

    Upstream shuffle files are cleaned up immediately rather than at the next JVM garbage collection.
    """
    return _stage_to_parquet(rows, storage.make_unique_path(rows.sparkSession, name))


@contextmanager
def stage_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the files on exit. The result must not be read outside the context."""
    with storage.temporary_folder(rows.sparkSession) as path:
        yield _stage_to_parquet(rows, path)


def _stage_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Return one row per id, dropping null ids and keeping the greatest row among duplicates.

    The check for duplicates shuffles only the ids.
    """
    non_null_df = rows.where(isnotnull(id_column))
    if (
        non_null_df.groupBy(id_column)
        .agg(count("*").alias("rows"))
        .where(col("rows") > 1)
        .isEmpty()
    ):
        return non_null_df
    # Map types are not orderable, so compare them as strings.
    sort_key = struct(
        *(
            col(name).cast("string") if "map<" in dtype else name
            for name, dtype in rows.dtypes
        )
    )
    return (
        non_null_df.groupBy(id_column)
        .agg(max_by(struct(*rows.columns), sort_key).alias("row"))
        .select("row.*")
    )


def with_passthrough_columns(documents: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text``, ``columns`` and a ``rest`` struct of all columns but ``text``, deduplicated by id.

    The struct carries the caller's columns through an operator without name collisions.
    """
    packed_df = documents.select("doc_id", "text", *columns, struct("*").alias("rest"))
    return deduplicate_by_id(
        packed_df.withColumn("rest", col("rest").dropFields("text")), "doc_id"
    )


def select_unique_documents(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, and apply :func:`deduplicate_by_id`."""
    return deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), "text"), "doc_id"
    )


def bounded_sample(
    rows: DataFrame, id_column: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample at most ``max_rows`` rows by id hash, so the result is independent of partitioning.

    A prefilter keeps about twice that many. Without it, every partition would send ``max_rows`` rows to one task.
    """
    id_hash = xxhash64(id_column, lit(seed))
    fraction = (2 * max_rows + 100) / max(rows.count(), 1)
    return (
        rows.where(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, id_column)
        .limit(max_rows)
    )


def top_k_count_threshold(counts_df: DataFrame, max_rows: int) -> int:
    """Return a ``count`` threshold met by at most ``max_rows`` rows, within 10% of the lowest such threshold.

    Uses a log-scale histogram to avoid sorting the rows.
    """
    histogram_df = counts_df.groupBy(floor(log(1.1, "count"))).agg(
        F.max("count"), count("*")
    )
    cumulative_rows = 0
    for _, max_count, bucket_rows in sorted(histogram_df.collect(), reverse=True):
        cumulative_rows += bucket_rows
        if cumulative_rows > max_rows:
            return max_count + 1
    return 1


def join_sample_texts(documents: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Join ``text`` onto a :func:`bounded_sample` by ``doc_id``, using a broadcast to avoid shuffling the corpus."""
    joined_df = documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    return joined_df.groupBy(*sample_df.columns).agg(F.max("text").alias("text"))
