"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.operators.forest import compose_root_mappings, find_roots
from chainloom.store.scratch import stage


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest node in its component.

    ``edges`` has two node columns. In each iteration, every node with a lower neighbour takes the
    lowest one as its parent, and each resulting tree is contracted to its root. This converges in a
    logarithmic number of iterations, each on a smaller graph, and never collects a whole component
    or adjacency list.
    """
    root_mappings: list[DataFrame] = []
    previous_edges = None
    while True:
        canonical_edges = edges.toDF("a", "b").selectExpr(
            "greatest(a, b) as high", "least(a, b) as low"
        )
        staged_edges = stage(canonical_edges.where("high != low").distinct())
        if previous_edges:
            previous_edges.discard()
        previous_edges = staged_edges
        if not staged_edges.rows:
            return compose_root_mappings(
                root_mappings or [staged_edges.frame.toDF("node", "root")]
            )
        parent_links = stage(
            staged_edges.frame.groupBy("high").agg(F.min("low")).toDF("node", "parent")
        )
        roots = find_roots(parent_links).select("node", "root")
        parent_links.discard()
        root_mappings.append(roots)
        edges = (
            staged_edges.frame.join(roots.toDF("high", "high_root"), "high")
            .join(roots.toDF("low", "low_root"), "low", "left")
            .selectExpr("high_root", "coalesce(low_root, low)")
        )
