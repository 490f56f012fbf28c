"""Modularity-based community detection on the address payment graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.graph.payments import aggregate_tx_parties
from chainloom.operators.coins import aggregate_coins
from chainloom.operators.forest import compose_root_mappings, find_roots
from chainloom.operators.skew import attach, broadcast_staged_if_small
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import StagedTable, materialize, stage


def merge_by_modularity(edges: DataFrame) -> tuple[DataFrame, float]:
    """Return the community ``root`` of each non-root ``node``, and the final modularity.

    ``edges`` has nodes ``a`` and ``b`` and a ``weight``; direction is ignored. At each level, every
    community merges with the neighbour that gives the highest gain, and the graph is contracted.
    The number of communities with a positive gain at least halves per level. Iteration stops once
    modularity no longer increases.
    """
    graph = _aggregate_undirected_edges(edges)
    degrees = _compute_weighted_degrees(_symmetrize_edges(graph.frame))
    root_mappings: list[DataFrame] = []
    while (merge_links := _select_merge_links(graph.frame, degrees)).rows:
        roots = find_roots(merge_links).select("node", "root")
        merged_graph = _aggregate_undirected_edges(
            graph.frame.join(roots.toDF("a", "root_a"), "a", "left")
            .join(roots.toDF("b", "root_b"), "b", "left")
            .selectExpr(
                "coalesce(root_a, a) as a", "coalesce(root_b, b) as b", "weight"
            )
        )
        merged_degrees = _compute_weighted_degrees(
            _symmetrize_edges(merged_graph.frame)
        )
        if _compute_modularity(merged_degrees) <= _compute_modularity(degrees):
            break
        for stale_table in (graph, degrees, merge_links):
            stale_table.discard()
        graph, degrees = merged_graph, merged_degrees
        root_mappings.append(roots)
    return compose_root_mappings(
        root_mappings or [merge_links.frame.toDF("node", "root").limit(0)]
    ), _compute_modularity(degrees)


def _aggregate_undirected_edges(edges: DataFrame) -> StagedTable:
    """Sum weights per undirected edge, with ``a <= b`` so each is stored and joined only once."""
    canonical_edges = edges.selectExpr(
        "least(a, b) as a", "greatest(a, b) as b", "weight"
    )
    return stage(canonical_edges.groupBy("a", "b").agg(F.expr("sum(weight) as weight")))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) as (a, b)", "* except (a, b)")


def _compute_weighted_degrees(graph: DataFrame) -> StagedTable:
    return stage(
        graph.groupBy("a").agg(
            F.expr("sum(weight) as degree"),
            F.expr("sum(if(a = b, weight, 0)) as inside"),
        ),
        total=F.sum("degree"),
        inside=F.sum("inside"),
        squares=F.expr(
            "sum(cast(degree as decimal(18, 0)) * cast(degree as decimal(18, 0)))"
        ),
    )


def _compute_modularity(degrees: StagedTable) -> float:
    total_degree, internal_weight, sum_of_squares = (
        degrees.measures[name] for name in ("total", "inside", "squares")
    )
    return (
        internal_weight / total_degree - int(sum_of_squares) / total_degree**2
        if total_degree
        else 0.0
    )


def _select_merge_links(graph: DataFrame, nodes: StagedTable) -> StagedTable:
    """Link each node to its highest-gain neighbour. In a mutual pair, the lower node is the root.

    The gain is normalized by the geometric mean of the degrees, so hubs do not dominate the merges.
    """
    degrees = nodes.frame.selectExpr("a", "cast(degree as double)")
    expected_weight_expr = f"degree_a * degree_b / {nodes.measures['total'] or 1}"
    gains = (
        graph.where("a != b")
        .join(degrees.toDF("a", "degree_a"), "a")
        .join(degrees.toDF("b", "degree_b"), "b")
        .selectExpr(
            "a",
            "b",
            f"(weight - {expected_weight_expr}) / sqrt(degree_a * degree_b) as gain",
        )
        .where("gain > 0")
    )
    best_neighbours = (
        _symmetrize_edges(gains)
        .groupBy("a")
        .agg(F.expr("min(struct(-gain, b)).b as b"))
    )
    pairs = best_neighbours.groupBy(
        F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")
    )
    links = pairs.agg(F.expr("max(a) as node"))
    return stage(links.selectExpr("node", "if(node = high, low, high) as parent"))


def address_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses into communities that pay each other more often than expected by chance.

    The edge weight between two addresses is the number of transactions in which one pays the other.
    Each address gets a ``community_id`` (the community's lowest address) and a ``community_size``.
    ``modularity`` scores the whole clustering and is the same in every row: 0 is no better than
    random and 1 is the upper bound.

    To avoid a cross join of senders and recipients, each is linked to the transaction, weighted by
    its number of counterparties there. The cost of a wide transaction stays linear in its rows.
    """
    dataset = Dataset(spark, data_dir)
    coins = materialize(aggregate_coins(dataset["outputs"]))
    # Numeric IDs are far cheaper to shuffle than addresses. Materialize them to keep them stable.
    address_ids = materialize(
        coins.select("address")
        .distinct()
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = _build_bipartite_edges(
        materialize(
            attach(
                aggregate_tx_parties(coins, dataset["inputs"]), address_ids, "address"
            )
        )
    )
    roots, _ = merge_by_modularity(
        edges.selectExpr("node as a", "tx_node as b", "weight")
    )
    members = materialize(
        address_ids.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    communities = members.groupBy("root").agg(
        F.expr("min(address) as community_id"), F.expr("count(*) as community_size")
    )
    modularity = _compute_owner_modularity(edges.join(members, "node"))
    result = attach(
        members, broadcast_staged_if_small(stage(communities)), "root"
    ).drop("node", "root")
    return result.withColumn("modularity", F.lit(modularity))


def _build_bipartite_edges(tx_parties: DataFrame) -> DataFrame:
    """Link each address's ``node`` to a negative ``tx_node`` ID, weighted by counterparty count."""
    party_counts = materialize(
        tx_parties.groupBy("tx_hash")
        .agg(F.expr("count(sent) as senders"), F.expr("count(received) as recipients"))
        .withColumn("tx_node", -1 - F.monotonically_increasing_id())
    )
    roles = tx_parties.selectExpr(
        "tx_hash",
        "node",
        "int(sent is not null) as sends",
        "int(received is not null) as receives",
    )
    weight_expr = (
        "sends * (recipients - receives) + receives * (senders - sends) as weight"
    )
    weighted_edges = attach(roles, party_counts, "tx_hash").selectExpr(
        "* except (tx_hash)", weight_expr
    )
    return materialize(weighted_edges.where("weight > 0").drop("senders", "recipients"))


def _compute_owner_modularity(bipartite_edges: DataFrame) -> float:
    """Compute sender-to-recipient graph modularity from counts per transaction and ``root``."""
    internal_weight_expr = (
        "2 * (sum(sends) * sum(receives) - sum(sends * receives)) as inside"
    )
    community_weights = bipartite_edges.groupBy("tx_node", "root").agg(
        F.expr(internal_weight_expr), F.expr("sum(weight) as degree")
    )
    edges_expr = "stack(2, root, inside, null, degree - inside) as (b, weight)"
    return _compute_modularity(
        _compute_weighted_degrees(community_weights.selectExpr("root as a", edges_expr))
    )
