"""Mix sources to target weights using only DataFrame operations.

The word budget is split into fixed-size blocks. The Sainte-Laguë method allocates a whole number of blocks to each
source, then divides them among that source's shards, which stay small regardless of source size. Each shard's
documents are shuffled by seed and repeated up to the epoch limit, and its quota is taken from the start.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from candleworks.functions.times import floor_div
from candleworks.llm.tables import deduplicate_by_id, stage, with_passthrough_columns
from candleworks.operators.skew import lookup_join
from candleworks.operators.timeline import Timeline, position, total
from candleworks.storage import checkpoint

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = checkpoint(
        documents.select("source", isnull("source").alias("unnamed")).distinct()
    )
    numbered = (
        _global_timeline(sources, "unnamed", "source").running(number=position()).rows
    )
    cycle_index = pmod(col("number") - 1, lit(len(weight_cycle))).cast("int")
    return numbered.select(
        "source",
        get(lit([float(weight) for weight in weight_cycle]), cycle_index).alias(
            "weight"
        ),
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    block_words: int = 32,
    shard_documents: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return each ``doc_id`` with its word count (``size``), ``source_size``, source ``target`` and words ``taken``.

    ``budget`` times the total word count is divided among the sources by ``weights``. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed by weight. The words taken from a source
    are within about one block of its target, or one block per shard if the source is exhausted. At most one
    document per shard is truncated.

    A null source is treated like any other. Sources without a positive weight get no allocation, and null texts
    count as zero words. Rows with a null id are dropped, duplicate ids keep the greatest row, and other columns
    are ignored.
    """
    if budget < 0 or min(max_epochs, block_words, shard_documents) < 1:
        raise ValueError(
            "the budget must not be negative, and epochs, blocks and shards must be positive"
        )
    deduplicated = deduplicate_by_id(
        documents.select("doc_id", "text", "source"), "doc_id"
    )
    word_count = zeroifnull(regexp_count("text", lit(f"[^{_WHITESPACE_CHARS}]+"))).cast(
        "long"
    )
    doc_sizes = stage(
        deduplicated.select("doc_id", _source_key(), word_count.alias("size")),
        "document-sizes",
    )

    sources = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"),
        ceil(count("*") / shard_documents).alias("shards"),
    )
    positive_weights = (
        weights.where(col("weight") > 0)
        .groupBy(_source_key())
        .agg(F.max("weight").alias("weight"))
    )
    sources = _with_targets(
        checkpoint(sources.join(positive_weights, "key", "left")), budget, max_epochs
    )
    total_target, num_sources = sources.agg(
        zeroifnull(F.sum("target")), count("*")
    ).first()
    source_shares = sources.withColumns(
        {"whole": lit(0), "share": try_divide("target", lit(total_target))}
    )
    blocks = apportion(
        source_shares,
        "whole",
        "key",
        seats=lit(round(total_target / block_words)),
        rivals=lit(num_sources),
    )
    sources = sources.join(
        blocks.select("key", col("seats").alias("source_blocks")), "key", "left"
    )

    shard_id = pmod(xxhash64("doc_id", lit(seed), lit("shard")), "shards")
    sharded = lookup_join(doc_sizes, sources.drop("weight"), ["key"]).withColumn(
        "shard", shard_id
    )
    shard_shares = sharded.groupBy("key", "shard", "shards", "source_blocks").agg(
        try_divide(F.sum("size"), first("source_size")).alias("share")
    )
    quotas = apportion(
        shard_shares, "key", "shard", seats=col("source_blocks"), rivals=col("shards")
    )
    words_taken = _words_taken(zeroifnull("seats") * block_words, max_epochs, seed)
    with_quotas = sharded.join(quotas, ["key", "shard"], "left")
    return with_quotas.select(
        "doc_id", "size", "source_size", "target", words_taken.alias("taken")
    )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Expand a :func:`plan_mix` plan to one row per document copy, with its zero-based ``epoch`` and words ``taken``.

    Partial copies are truncated after the last word taken. Existing ``epoch`` and ``taken`` columns are replaced.
    """
    input_columns = [
        name for name in documents.columns if name.lower() not in ("epoch", "taken")
    ]
    selected = plan.where(col("taken") > 0).select("doc_id", "size", "taken")
    epochs = sequence(lit(0), floor_div(col("taken") - 1, col("size")))
    copies = (
        with_passthrough_columns(documents, "source")
        .join(selected, "doc_id")
        .withColumn("epoch", explode(epochs))
    )
    words_taken = least("size", col("taken") - col("epoch") * col("size"))
    words = regexp_extract_all(
        "text", lit(rf"\G[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+"), 0
    )
    truncated_text = array_join(F.slice(words, 1, words_taken.cast("int")), "")
    text = when(words_taken == col("size"), col("text")).otherwise(truncated_text)
    columns = (
        (text if name == "text" else col("rest")[name]).alias(name)
        for name in input_columns
    )
    return copies.select(*columns, "epoch", words_taken.alias("taken"))


def apportion(
    parties: DataFrame, group_col: str, party_col: str, seats: Column, rivals: Column
) -> DataFrame:
    """Allocate each group's ``seats`` among its parties with a positive ``share``, using the Sainte-Laguë method.

    Seats go to the highest quotients of share divided by 1, 3, 5 and so on, with ties broken by ascending
    ``party_col``. ``rivals`` is an upper bound on the parties per group. Rounding shifts each party by at most half
    a seat, which leaves only about two quotients per party undecided. Only those are ranked, so the cost does not
    grow with the number of seats.
    """

    def round_quota(total_seats: Column) -> Column:
        return floor(col("share") * greatest(total_seats, lit(0)) + 0.5)

    min_seats = round_quota(seats - rivals / 2 - 1)
    max_seats = round_quota(seats + rivals / 2 + 1)
    # A party's first claim covers all its guaranteed seats; each later claim is for one contested seat.
    exploded_seats = posexplode(sequence(min_seats, max_seats)).alias("claim", "seat")
    claims = parties.where(col("share") > 0).select(
        group_col, party_col, "share", seats.alias("house_size"), exploded_seats
    )
    is_contested = col("claim") > 0
    inverse_quotient = when(
        is_contested, (2 * col("seat") - 1) / col("share")
    ).otherwise(0)
    claims = claims.withColumns(
        {
            "cost": inverse_quotient,
            "seats": when(is_contested, 1).otherwise(col("seat")),
        }
    )
    ranked = (
        Timeline.of(checkpoint(claims), [group_col], ["cost", party_col])
        .running(given=total("seats"))
        .rows
    )
    seats_won = when(col("given") <= col("house_size"), col("seats")).otherwise(0)
    return ranked.groupBy(group_col, party_col).agg(F.sum(seats_won).alias("seats"))


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("key")


def _global_timeline(df: DataFrame, *order_by: str) -> Timeline:
    return Timeline.of(df.withColumn("whole", lit(0)), ["whole"], order_by)


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: a common level times the source's weight, limited to the source's cap.

    Sources are sorted by the level at which they reach their cap. Treating each in turn as the first uncapped
    source gives a candidate level: the budget left after the earlier caps, divided by the remaining weight.
    The actual level is the maximum of these candidates.
    """
    total_words, total_weight = sources.agg(
        zeroifnull(F.sum("source_size")), zeroifnull(F.sum("weight"))
    ).first()
    cap = col("source_size") * max_epochs
    weight = col("weight")
    fill_order = _global_timeline(
        sources.where(weight > 0).withColumn("full_at", cap / weight), "full_at", "key"
    )
    running_totals = fill_order.running(caps=total(cap), weights=total(weight)).rows
    levels = (budget * total_words - (col("caps") - cap)) / greatest(
        total_weight - (col("weights") - weight), weight
    )
    level = running_totals.agg(F.max(levels)).first()[0] or 0.0
    return sources.withColumn(
        "target", least(cap, level * zeroifnull(weight)).cast("double")
    )


def _words_taken(quota: Column, max_epochs: int, seed: int) -> Column:
    """Count each document's words within the first ``quota`` words of its shuffled, repeated shard."""
    shard_window = Window.partitionBy("key", "shard")
    size = col("size")
    ordered_window = shard_window.orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
    shard_size = greatest(F.sum(size).over(shard_window), lit(1))
    offset = (
        F.sum(size).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - size
    )
    capped_quota = least(quota, max_epochs * shard_size)
    return floor_div(capped_quota, shard_size) * size + least(
        greatest(capped_quota % shard_size - offset, lit(0)), size
    )
