"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from candleworks.operators.skew import SkewAwareLookup
from candleworks.storage import checkpoint


def connected_components(nodes: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, a representative node's ID, to ``nodes``. ``edges`` has node ID columns ``a`` and ``b``.

    Each iteration merges every node into the first node of its closed neighbourhood in a pseudo-random order. This
    shrinks the graph by a constant fraction, so even long chains converge in few iterations. The first iteration
    orders by node ID, which immediately collapses star graphs centred on their smallest ID.
    """
    labelled = nodes.withColumn("component", col(id_col))
    for iteration in itertools.count():
        edges = checkpoint(
            edges.select("a", "b").where(col("a") != col("b")).distinct()
        )
        if edges.isEmpty():
            return labelled
        endpoints = array("a", "b")
        priority = (
            xxhash64("neighbour", lit(iteration)) if iteration else col("neighbour")
        )
        neighbourhoods = edges.withColumn("member", explode(endpoints)).withColumn(
            "neighbour", explode(endpoints)
        )
        leader_mapping = neighbourhoods.groupBy("member").agg(
            min_by("neighbour", priority).alias("leader")
        )
        leader_lookup = SkewAwareLookup(leader_mapping, ["member"])
        labelled = checkpoint(_map_to_leaders(leader_lookup, labelled, "component"))
        edges = _map_to_leaders(
            leader_lookup, _map_to_leaders(leader_lookup, edges, "a"), "b"
        )


def _map_to_leaders(
    leader_lookup: SkewAwareLookup, df: DataFrame, column: str
) -> DataFrame:
    joined = leader_lookup.join(df.withColumnRenamed(column, "member"), "left")
    return joined.withColumn(column, coalesce("leader", "member")).drop(
        "leader", "member"
    )
