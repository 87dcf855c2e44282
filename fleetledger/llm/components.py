"""Distributed connected components, computed without collecting the graph to the driver."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.documents import materialize, build_and_materialize
from fleetledger.operators.joins import lookup_join


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Link each node's other parents to its minimum parent, then apply one round of pointer jumping.

    The ``moved`` column flags edges that changed.
    """
    node, parent, min_parent, grandparent = map(
        F.col, ("node", "parent", "lowest", "above")
    )
    min_parents = materialize(
        edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    )
    relinked = lookup_join(edges, min_parents, ["node"]).select(
        F.when(parent == min_parent, node).otherwise(parent).alias("node"),
        min_parent.alias("parent"),
        (parent != min_parent).alias("moved"),
    )
    with_grandparents = lookup_join(
        relinked, min_parents.toDF("parent", "above"), ["parent"], "left"
    )
    has_changed = F.bool_or(F.col("moved") | grandparent.isNotNull())
    return with_grandparents.groupBy(
        "node", F.coalesce(grandparent, parent).alias("parent")
    ).agg(has_changed.alias("moved"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``pairs`` is an edge list with columns ``one`` and ``other``. Self-loops and edges with a null endpoint are
    ignored. Each iteration halves the path lengths and is materialized.
    """
    valid_pairs = pairs.filter(F.col("one") != F.col("other"))
    edges = materialize(
        valid_pairs.select(
            F.greatest("one", "other").alias("node"),
            F.least("one", "other").alias("parent"),
        )
    )
    while True:
        edges = build_and_materialize(
            pairs.sparkSession, partial(_compress_paths, edges.select("node", "parent"))
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", F.col("parent").alias("root"))
