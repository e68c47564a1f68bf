"""Template mining for unstructured log messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    bool_or,
    col,
    count,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from candleworks.operators.logs import is_error
from candleworks.operators.skew import lookup_join
from candleworks.storage import checkpoint

WILDCARD = "<*>"

# Quoted strings and tokens containing a digit are treated as variables regardless of position.
_VARIABLE_TOKEN_PATTERN = r"""(?<!\S)(?:'[^'\n]*+'|"[^"\n]*+"|[^\s\d]*+\d\S*+)"""


def learn_patterns(entries: DataFrame, min_variants: int = 4) -> DataFrame:
    """Return entry and error counts, first and last seen times, and an example per service and ``template``.

    Obvious variables are masked first, so most entries are aggregated before the shuffle. A token then becomes
    a wildcard if otherwise identical templates have a wildcard, or at least ``min_variants`` distinct tokens,
    at that position. New wildcards can expose more variable tokens, so this repeats until convergence.
    """
    masked = regexp_replace("message", _VARIABLE_TOKEN_PATTERN, WILDCARD)
    entry_templates = entries.dropna(subset=["service", "message"]).select(
        "service",
        trim(regexp_replace(masked, r"\s+", " ")).alias("template"),
        lit(1).alias("entries"),
        is_error().cast("int").alias("errors"),
        col("received_at").alias("first_seen_at"),
        col("received_at").alias("last_seen_at"),
        col("message").alias("example"),
    )
    patterns = checkpoint(_merge_duplicate_templates(entry_templates))
    while (generalised := _generalise(patterns, min_variants)) is not None:
        patterns = checkpoint(_merge_duplicate_templates(generalised))
    return patterns


def _generalise(patterns: DataFrame, min_variants: int) -> DataFrame | None:
    """Mask each template's most variable token, unless it is the only literal left. Return None if none qualifies.

    A template's fingerprint is the XOR of its token hashes. XORing one token's hash back out gives a key for that
    token's context, so the cost per token does not depend on message length.
    """
    tokens = split("template", " ")
    hashes = transform(tokens, lambda token, index: xxhash64("service", index, token))
    fingerprint = aggregate(
        "hashes", lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    fingerprinted = patterns.withColumn("hashes", hashes).withColumn(
        "fingerprint", fingerprint
    )
    counted = fingerprinted.withColumn(
        "fixed_words", size(array_remove(tokens, WILDCARD))
    )
    slots = counted.select(
        "service",
        "fingerprint",
        "fixed_words",
        posexplode(tokens).alias("place", "word"),
    ).select(
        "fingerprint",
        "fixed_words",
        "place",
        col("fingerprint")
        .bitwiseXOR(xxhash64("service", "place", "word"))
        .alias("context"),
        (col("word") == WILDCARD).alias("is_open"),
    )
    contexts = slots.groupBy("context").agg(
        count("*").alias("variants"), bool_or("is_open").alias("any_open")
    )
    variable_contexts = contexts.where(
        col("variants") >= when(col("any_open"), 2).otherwise(min_variants)
    )
    slots_to_mask = checkpoint(
        lookup_join(
            slots.where(~col("is_open") & (col("fixed_words") > 1)),
            variable_contexts,
            ["context"],
        )
        .groupBy("fingerprint")
        .agg(max_by("place", struct("variants", "place")).alias("place"))
    )
    if slots_to_mask.isEmpty():
        return None
    masked = transform(
        tokens,
        lambda token, index: when(index == col("place"), WILDCARD).otherwise(token),
    )
    return fingerprinted.join(slots_to_mask, "fingerprint", "left").withColumn(
        "template", array_join(masked, " ")
    )


def _merge_duplicate_templates(patterns: DataFrame) -> DataFrame:
    return patterns.groupBy("service", "template").agg(
        F.sum("entries").alias("entries"),
        F.sum("errors").alias("errors"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.min("example").alias("example"),
    )
