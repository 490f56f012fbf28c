"""Tests comparing graph jobs with brute-force reference implementations."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import pytest

from chainloom.graph import communities, rank, tracing, wallets
from chainloom.graph.components import find_connected_components
from chainloom.graph.payments import aggregate_tx_parties, build_payment_edges
from chainloom.operators.coins import aggregate_coins
from chainloom.operators.forest import find_roots
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import materialize, stage
from tests import by_hand
from tests.builders import frame, read_table
from tests.comparing import assert_same_rows, collect_sorted_rows


def reference_wallets(data_dir: str) -> dict[str, set[str]]:
    senders = [
        {coin.owner for coin in spent_coins}
        for spent_coins in by_hand.get_spent_coins_by_tx(data_dir).values()
    ]
    return by_hand.components({coin.owner for coin in by_hand.coins(data_dir)}, senders)


def reference_pagerank(nodes: set, edges: set, iterations: int) -> list[tuple]:
    out_degrees = Counter(src for src, _ in edges)
    in_degrees = Counter(dst for _, dst in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degrees[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for src, dst in edges:
            next_scores[dst] += 0.85 * scores[src] / out_degrees[src]
        scores = next_scores
    return [(node, scores[node], in_degrees[node], out_degrees[node]) for node in nodes]


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_find_roots_resolves_long_paths_and_excludes_cycles(spark, settings, threshold):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    path = [(n + 1, n) for n in range(300)]
    cycle_with_tail = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-5, -5)]
    roots_df = find_roots(
        stage(frame(spark, path + cycle_with_tail, "node int, parent int"))
    )
    assert collect_sorted_rows(roots_df) == [
        (node, parent, 0, node) for node, parent in path
    ]


def test_connected_components_of_paths_stars_and_random_edges(spark):
    rng = Random(2)
    edges = list(pairwise(rng.sample(range(400), 400)))
    edges += list(pairwise(range(1000, 1100)))
    edges += [(2999, leaf) for leaf in range(2000, 2300)] + [(5000, 5000)]
    edges += [
        (rng.randrange(3000, 3500), rng.randrange(3000, 3500)) for _ in range(300)
    ]
    component_by_node = by_hand.components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )
    assert (
        collect_sorted_rows(
            find_connected_components(frame(spark, edges, "a int, b int"))
        )
        == expected
    )


def test_address_clusters(spark, data_dir):
    cluster_by_owner = reference_wallets(data_dir)
    expected = [
        (owner, min(members), len(members))
        for owner, members in cluster_by_owner.items()
    ]
    assert_same_rows(
        collect_sorted_rows(wallets.address_clusters(spark, data_dir)), expected
    )


def test_cluster_balances(spark, data_dir):
    cluster_ids = {
        owner: min(members) for owner, members in reference_wallets(data_dir).items()
    }
    spent_coins = set().union(*by_hand.get_spent_coins_by_tx(data_dir).values())
    balances = Counter()
    label_counts = defaultdict(Counter)
    for coin in set(by_hand.coins(data_dir)) - spent_coins:
        balances[cluster_ids[coin.owner]] += coin.value
    for address, label in {
        tuple(row.values()) for row in read_table(data_dir, "labels")
    }:
        if address in cluster_ids and label is not None:
            label_counts[cluster_ids[address]][label] += 1

    def get_top_label(cluster_id: str) -> tuple:
        return min(
            label_counts[cluster_id].items(),
            key=lambda item: (-item[1], item[0]),
            default=(None, 0),
        )

    expected = [
        (cluster_id, size, balances[cluster_id], *get_top_label(cluster_id))
        for cluster_id, size in Counter(cluster_ids.values()).items()
    ]
    assert_same_rows(
        collect_sorted_rows(wallets.cluster_balances(spark, data_dir)), expected
    )


def test_address_rank(spark, data_dir):
    owners = {coin.owner for coin in by_hand.coins(data_dir)}
    edges = {(sender, recipient) for _, sender, recipient in by_hand.payments(data_dir)}
    assert_same_rows(
        collect_sorted_rows(rank.address_rank(spark, data_dir)),
        reference_pagerank(owners, edges, 20),
    )


def test_splitting_high_degree_node_does_not_change_ranks(spark):
    edges = {("hub", f"n{n}") for n in range(30)} | {
        (f"n{n}", "hub") for n in range(0, 30, 3)
    }
    nodes = {"alone"} | {node for edge in edges for node in edge}
    ranks_df = rank.page_rank(
        frame(spark, [(node,) for node in nodes], "id string"),
        frame(spark, list(edges), "sender string, recipient string"),
        iterations=3,
        edges_per_slice=4,
    )
    assert_same_rows(collect_sorted_rows(ranks_df), reference_pagerank(nodes, edges, 3))


def test_tiling_wide_transactions_emits_each_payment_once(spark, medium_dir):
    dataset = Dataset(spark, medium_dir)
    edges_df = build_payment_edges(
        materialize(
            aggregate_tx_parties(aggregate_coins(dataset["outputs"]), dataset["inputs"])
        ),
        tile_side=2,
    )
    payments_df = edges_df.where("sender != recipient").select(
        "tx_hash", "sender", "recipient"
    )
    assert collect_sorted_rows(payments_df) == sorted(by_hand.payments(medium_dir))


def test_taint_shares(spark, data_dir):
    flagged = {
        r["address"]
        for r in read_table(data_dir, "watchlist")
        if r["reason"] == "flagged"
    }
    coins = by_hand.coins(data_dir)
    spent_coins_by_tx = by_hand.get_spent_coins_by_tx(data_dir)
    taints = {coin: float(coin.owner in flagged) for coin in coins}

    def compute_weighted_taint(tx_hash: bytes) -> float:
        total = sum(coin.value for coin in spent_coins_by_tx[tx_hash])
        return (
            sum(c.value * taints[c] for c in spent_coins_by_tx[tx_hash]) / total
            if total > 0
            else 0.0
        )

    for _ in range(8):
        taints = {
            coin: 1.0 if coin.owner in flagged else compute_weighted_taint(coin.tx_hash)
            for coin in coins
        }
    spent_coins = set().union(*spent_coins_by_tx.values())
    expected = [
        (coin.tx_hash.hex().upper(), *coin[1:], taint, coin not in spent_coins)
        for coin, taint in taints.items()
        if taint > 0
    ]
    assert_same_rows(
        collect_sorted_rows(tracing.taint_shares(spark, data_dir)), expected
    )


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    cliques = [range(start, start + 6) for start in range(0, 36, 6)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 36, 1) for clique in cliques]
    roots_df, _ = communities.merge_by_modularity(
        frame(spark, edges, "a int, b int, weight int")
    )
    community_by_node = by_hand.components(range(36), collect_sorted_rows(roots_df))
    assert {frozenset(members) for members in community_by_node.values()} == set(
        map(frozenset, cliques)
    )


def test_communities_cover_all_owners_and_report_correct_modularity(spark, data_dir):
    rows = communities.address_communities(spark, data_dir).collect()
    community_ids = {row.address: row.community_id for row in rows}
    sizes = Counter(community_ids.values())
    assert (
        len(rows)
        == len(community_ids)
        == len({coin.owner for coin in by_hand.coins(data_dir)})
    )
    assert all(row.community_size == sizes[row.community_id] for row in rows)
    assert all(
        community_ids[community_id] == community_id <= address
        for address, community_id in community_ids.items()
    )

    edges = [
        (community_ids[a], community_ids[b]) for _, a, b in by_hand.payments(data_dir)
    ]
    degrees = Counter(endpoint for edge in edges for endpoint in edge)
    internal_edge_fraction = sum(a == b for a, b in edges) / len(edges)
    modularity = internal_edge_fraction - sum(
        (degree / (2 * len(edges))) ** 2 for degree in degrees.values()
    )
    assert rows[0].modularity == pytest.approx(modularity)
    assert internal_edge_fraction > 0.5 and modularity > 0.4


def test_merging_communities_writes_each_edge_once(spark, monkeypatch):
    staged_tables = []

    def stage_spy(df, **metrics):
        staged_tables.append(stage(df, **metrics))
        return staged_tables[-1]

    monkeypatch.setattr(communities, "stage", stage_spy)
    edges = [
        (a, b, 1)
        for start in (0, 5)
        for a, b in combinations(range(start, start + 5), 2)
    ]
    edges += [(5, 4, 1), (1, 0, 1), (9, 9, 1)]
    edges_df = frame(spark, edges, "a int, b int, weight int")
    roots_df, modularity = communities.merge_by_modularity(edges_df)
    community_by_node = by_hand.components(range(10), collect_sorted_rows(roots_df))
    assert (community_by_node[0], community_by_node[9]) == (
        set(range(5)),
        set(range(5, 10)),
    )
    assert modularity == pytest.approx(22 / 23 - 1 / 2)
    assert max(table.rows for table in staged_tables) == len(
        {frozenset(edge[:2]) for edge in edges}
    )
