"""Resolve parent links to their roots by pointer jumping, in a logarithmic number of passes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import attach, can_broadcast
from chainloom.store.scratch import StagedTable, materialize, stage

# A pass of n jumps multiplies the distance covered by n + 1. Jumps are cheap without a shuffle.
BROADCAST_JOIN_JUMPS = 7
SHUFFLE_JOIN_JUMPS = 3


def find_roots(edges: StagedTable) -> DataFrame:
    """Add the node's ``root`` and ``depth`` to each edge from ``node`` to ``parent``.

    ``edges`` has one row per node. A parent without a row of its own is a root. Nodes that lead
    into a cycle have no root and are dropped. Each pass advances only the unresolved nodes.

    The lookup of all edges is rebuilt on every pass. After the first pass, it is broadcast only if
    its total size over the worst-case number of passes (a single chain) fits the broadcast limit.
    """
    max_passes = 1 + math.ceil(math.log(edges.rows + 1, BROADCAST_JOIN_JUMPS + 1))
    active = edges.frame.selectExpr(
        "*", "parent as root", "1L as depth", "false as arrived"
    )
    resolved: list[DataFrame] = []
    while True:
        all_nodes = union_by_name(active, *resolved)
        pointers = all_nodes.selectExpr(
            "node as via", "struct(root, depth, arrived) as onward"
        )
        jumps = SHUFFLE_JOIN_JUMPS
        if can_broadcast(pointers, edges.rows * (max_passes if resolved else 1)):
            pointers = F.broadcast(pointers)
            jumps = BROADCAST_JOIN_JUMPS
        for _ in range(jumps):
            active = _jump_pointers(active, pointers)
        result = stage(active, arrived=F.count_if("arrived"))
        resolved.append(result.frame.where("arrived"))
        # Every pass resolves the node nearest its root, so no progress means only cycles remain.
        if result.measures["arrived"] in (0, result.rows):
            return union_by_name(*resolved).drop("arrived")
        active = result.frame.where("not arrived")


def _jump_pointers(active: DataFrame, pointers: DataFrame) -> DataFrame:
    # Resolved nodes share a few roots, so use the node itself as their join key to avoid skew.
    joined = active.join(
        pointers, F.expr("if(arrived, node, root) = via and not arrived"), "left"
    )
    return joined.selectExpr(
        "* except (via, onward, root, depth, arrived)",
        "coalesce(onward.root, root) as root",
        "depth + coalesce(onward.depth, 0) as depth",
        "coalesce(onward.arrived, true) as arrived",
    )


def compose_root_mappings(levels: list[DataFrame]) -> DataFrame:
    """Compose ``node``-to-``root`` mappings, where each level's nodes are roots of earlier levels.

    The first level is by far the largest, so the others are composed first and it is joined once.
    """
    first_level, *later_levels = levels
    if not later_levels:
        return first_level
    composed = union_by_name(*later_levels)
    for level in later_levels[1:]:
        composed = _remap_roots(composed, level)
    return materialize(union_by_name(_remap_roots(first_level, composed), composed))


def _remap_roots(roots: DataFrame, root_mapping: DataFrame) -> DataFrame:
    joined = attach(roots, root_mapping.toDF("root", "new_root"), "root", how="left")
    return joined.selectExpr("node", "coalesce(new_root, root) as root")


def mark_ancestors(edges: DataFrame) -> DataFrame:
    """Return the ``node`` values that are ``marked`` or are ancestors of a marked node.

    ``edges`` has ``node``, ``parent`` and ``marked``. Each pass doubles the propagation distance.
    """
    previous = None
    while True:
        result = stage(
            edges, climbing=F.expr("count_if(marked and parent is not null)")
        )
        if previous:
            previous.discard()
        edges, previous = result.frame, result
        if not result.measures["climbing"]:
            return edges.where("marked").select("node")
        reached = (
            edges.where("marked")
            .selectExpr("parent as node", "true as reached")
            .distinct()
        )
        grandparents = edges.selectExpr("node as parent", "parent as grandparent")
        edges = (
            edges.join(reached, "node", "left")
            .join(grandparents, "parent", "left")
            .selectExpr(
                "node",
                "grandparent as parent",
                "marked or reached is not null as marked",
            )
        )
