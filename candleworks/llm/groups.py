"""Helpers for turning candidate groups into duplicate clusters: tiling of large groups, and connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, greatest, least, lit, pmod, xxhash64

from candleworks.llm.tables import stage
from candleworks.operators.components import connected_components
from candleworks.operators.skew import lookup_join


def assign_chunk(
    id_column: str, chunk_count: Column | str, seed: Column | int = 0
) -> Column:
    """Hash each id to one of ``chunk_count`` chunks. The assignment is deterministic across task retries."""
    return pmod(xxhash64(id_column, lit(seed)), chunk_count)


def tile(group_column: str, chunk_column: str, partner_column: str) -> Column:
    """Return the tile key for a pair of chunks in a group, regardless of their order."""
    return xxhash64(
        group_column,
        least(chunk_column, partner_column),
        greatest(chunk_column, partner_column),
    )


def smallest_reachable(edges: DataFrame, id_column: str) -> DataFrame:
    """Label every id in the materialised ``edges`` (``a``, ``b``) with ``component_id``, its smallest reachable id."""
    nodes = edges.select(explode(array("a", "b")).alias(id_column)).distinct()
    components = connected_components(nodes, id_column, edges)
    min_ids = components.groupBy("component").agg(
        F.min(id_column).alias("component_id")
    )
    return stage(
        lookup_join(components, min_ids, ["component"]).drop("component"), "components"
    )
