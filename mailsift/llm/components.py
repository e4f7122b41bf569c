"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.stages import checkpoint_and_release_shuffle


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. Component roots are omitted.

    ``edges`` has two columns of longs. The number of iterations is logarithmic in the component size. Neighbours are
    only aggregated and joined, never collected into a list, so there is no limit on node degree.
    """
    endpoints = [
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("component"),
    ]
    edges = checkpoint_and_release_shuffle(
        edges.select(*endpoints).filter("node != component").distinct()
    )
    while not _is_star_forest(edges):
        min_neighbours_df = _min_neighbours(edges).withColumnRenamed(
            "node", "component"
        )
        large_star_df = edges.join(min_neighbours_df, "component", "left").selectExpr(
            "node", "coalesce(least, component) AS component"
        )
        small_star_df = large_star_df.join(
            _min_neighbours(large_star_df), "node"
        ).selectExpr(
            "if(component = least, node, component) AS node", "least AS component"
        )
        edges = checkpoint_and_release_shuffle(small_star_df.distinct())
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, is_larger)"
    )
    node_flags_df = endpoints_df.groupBy("node").agg(
        F.expr("any(is_larger) AND count(*) > 1 AS tangled")
    )
    return node_flags_df.filter("tangled").count() == 0
