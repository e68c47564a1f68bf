"""Queries that run each operator with its production parameters on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    avg,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
)

from candleworks.llm import (
    class_lm,
    decontamination,
    embedding_dedup,
    jaccard,
    mixing,
    quality,
    repeats,
    toxicity,
)
from candleworks.llm.tables import read_table

SOURCE_WEIGHTS = (3, 1, 2)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate cluster at a Jaccard threshold of 0.75."""
    return jaccard.find_near_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words taken per document for a budget of 150% of the corpus, with source weights cycling 3, 1, 2."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document byte and span counts for repeats of at least 100 bytes, and a hash of the remaining text."""
    spans = repeats.find_repeated_spans(read_table(spark, data_dir, "documents"))
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return spans.select(
        "doc_id",
        (octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that fall in a 10-gram shared with a benchmark item, and summarise those items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination = decontamination.find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with one third of the documents held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(
        documents, toxicity_model(documents, read_table(spark, data_dir, "labels"))
    )
    return _predictions(scored, _toxicity_fold(), toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its nearest labelled neighbours, with one quarter held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(2, of=4)
    model = quality.train(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return _predictions(quality.score(documents, model), held_out, quality.THRESHOLD)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label matches at a cosine threshold of 0.98, its cluster and a representative flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log-probability under a class bigram model, with one seventh held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = class_lm.train(documents.where(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return class_lm.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train on documents outside the held-out third. Non-toxic labels are only used to estimate the class prior."""
    train_labels = labels.where(~_toxicity_fold() & col("toxic").isin(0, 1))
    prior = train_labels.agg(avg("toxic")).first()[0] or 0.0
    return toxicity.train(
        documents.where(~_toxicity_fold()), train_labels.where(col("toxic") == 1), prior
    )


def _toxicity_fold() -> Column:
    return _in_fold(1, of=3)


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
