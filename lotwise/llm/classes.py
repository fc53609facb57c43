"""Group linked ids into connected components, each identified by its minimum id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.tables import Store


def find_connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for each id transitively connected to a smaller id.

    ``edges`` has the same two columns, with the smaller id second. Each iteration makes a node's
    smallest neighbour its parent, reconnects its other neighbours to that parent, and halves all
    paths (based on Liu and Tarjan, SOSA 2019). Edges that tasks have already reduced to star
    graphs converge in very few iterations.
    """
    while True:
        edges = store(edges)
        min_id = F.min("class_id").alias("parent")
        max_id = F.max("class_id").alias("rival")
        parents = store(edges.groupBy("doc_id").agg(min_id, max_id))
        paths = parents.join(
            parents.drop("rival").toDF("parent", "above"), "parent", "left"
        )
        if paths.filter("above IS NOT NULL OR rival != parent").count() == 0:
            return parents.select("doc_id", F.col("parent").alias("class_id"))
        rewired = edges.join(parents.filter("rival != parent"), "doc_id").filter(
            "class_id != parent"
        )
        compressed = paths.select(
            "doc_id", F.coalesce("above", "parent").alias("class_id")
        )
        edges = compressed.union(rewired.select("class_id", "parent"))


def with_class_id(
    df: DataFrame, components: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Add the ``class_id`` for ``id_col``, defaulting to the id itself if it has no component."""
    joined = df.join(components.toDF(id_col, "class_id"), id_col, "left")
    return joined.withColumn("class_id", F.coalesce("class_id", id_col))
