"""Connected components by iterative graph contraction.

Each iteration merges every node into its lowest-ranked neighbour under a new pseudo-random ranking.
This shrinks the graph by a constant factor on average, regardless of topology, so even a long chain
converges in a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.runtime import checkpoint


def with_component(df: DataFrame, node_col: str, edge_list: DataFrame) -> DataFrame:
    """Add a ``component`` id shared by rows whose ``node_col`` ids are connected in ``edge_list``.

    ``edge_list`` has two columns of 64-bit node ids. An isolated node forms its own component.
    """
    symmetric_edges = edge_list.toDF("a", "b").selectExpr(
        "stack(2, a, b, b, a) AS (node, other)"
    )
    edges = checkpoint(_deduplicate_edges(symmetric_edges))
    mappings = []
    while not edges.isEmpty():
        mappings.append(_merge_targets(edges, seed=len(mappings)))
        edges = checkpoint(_contract_edges(edges, mappings[-1]))
    if not mappings:
        return df.withColumn("component", F.col(node_col))

    # Compose the mappings in reverse order, since later ones are smaller.
    composed = mappings.pop()
    for mapping in reversed(mappings):
        composed = _remap_node_ids(mapping, "target", composed)
    return _remap_node_ids(
        df.withColumn("component", F.col(node_col)), "component", composed
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("node") != F.col("other")).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours."""
    candidates = edges.select(
        "node", F.explode(F.array("node", "other")).alias("choice")
    )
    rank = F.xxhash64(F.lit(seed), "choice")
    return candidates.groupBy("node").agg(F.min_by("choice", rank).alias("target"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return _deduplicate_edges(
        _remap_node_ids(_remap_node_ids(edges, "node", mapping), "other", mapping)
    )


def _remap_node_ids(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its merge target, leaving unmapped ids unchanged."""
    lookup = mapping.toDF("_from", "_to")
    joined = df.join(lookup, F.col(column) == F.col("_from"), "left")
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")
