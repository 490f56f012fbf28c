"""Pure-Python model of the ledger's coins, for reference implementations of the graph jobs."""

from collections import defaultdict
from typing import NamedTuple

from tests.builders import read_table


class Coin(NamedTuple):
    tx_hash: bytes
    index: int
    owner: str
    value: int


def coins(data_dir: str) -> list[Coin]:
    rows_by_outpoint = defaultdict(list)
    for row in read_table(data_dir, "outputs"):
        if None not in row.values():
            rows_by_outpoint[row["tx_hash"], row["index"]].append(row)
    return [
        Coin(
            *outpoint,
            min(r["address"] for r in rows),
            int(max(r["value"] for r in rows)),
        )
        for outpoint, rows in rows_by_outpoint.items()
    ]


def get_spent_coins_by_tx(data_dir: str) -> dict[bytes, set[Coin]]:
    """Map each transaction hash to the coins that the transaction spends."""
    coins_by_outpoint = {coin[:2]: coin for coin in coins(data_dir)}
    spent_by_tx = defaultdict(set)
    for row in read_table(data_dir, "inputs"):
        if coin := coins_by_outpoint.get((row["in_hash"], row["in_index"])):
            spent_by_tx[row["tx_hash"]].add(coin)
    return spent_by_tx


def payments(data_dir: str) -> set[tuple[bytes, str, str]]:
    """Return all distinct ``(tx_hash, sender, recipient)`` tuples, excluding self-payments."""
    spent_by_tx = get_spent_coins_by_tx(data_dir)
    return {
        (output_coin.tx_hash, input_coin.owner, output_coin.owner)
        for output_coin in coins(data_dir)
        for input_coin in spent_by_tx[output_coin.tx_hash]
        if input_coin.owner != output_coin.owner
    }


def components(nodes, groups) -> dict:
    """Map each node to its connected component, treating the nodes in each group as connected."""
    component_by_node = {node: {node} for node in nodes}
    for group in groups:
        merged = set().union(*(component_by_node[node] for node in group))
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
