"""Wallet clustering by common input ownership: co-spent coins are assumed to share a holder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.graph.components import find_connected_components
from chainloom.operators.coins import (
    aggregate_coins,
    aggregate_holdings,
    join_spending_inputs,
)
from chainloom.operators.skew import attach
from chainloom.plans.workspace import publish_result
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import materialize


def find_wallet_roots(senders: DataFrame) -> DataFrame:
    """Map each non-root ``address`` to its ``cluster_id``, the lowest address in its wallet.

    ``senders`` has the ``spender`` and ``address`` of spent coins and is read twice. Each sender is
    linked only to its transaction's lowest sender, which connects them without building all pairs.
    """
    min_senders = senders.groupBy("spender").agg(F.expr("min(address) as lowest"))
    edges = attach(senders, min_senders, "spender").select("address", "lowest")
    return find_connected_components(edges).toDF("address", "cluster_id")


def with_cluster_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` of each row's ``address``."""
    joined = attach(df, roots, "address", how="left")
    return joined.withColumn("cluster_id", F.coalesce("cluster_id", "address"))


def assign_clusters(addresses: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``cluster_id`` and ``cluster_size`` of each address."""
    cluster_sizes = roots.groupBy("cluster_id").agg(
        F.expr("count(*) + 1 as cluster_size")
    )
    assignments = attach(
        with_cluster_id(addresses, roots), cluster_sizes, "cluster_id", how="left"
    )
    return assignments.fillna({"cluster_size": 1})


def aggregate_labelled_balances(
    balances: DataFrame, roots: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each cluster's address count, ``balance`` and ``label`` with the most ``votes``."""
    members = materialize(with_cluster_id(balances.select("address", "balance"), roots))
    totals = members.groupBy("cluster_id").agg(
        F.expr("count(*) as addresses"), F.expr("sum(balance) as balance")
    )
    top_labels = (
        attach(labels.dropna().distinct(), members, "address")
        .groupBy("cluster_id", "label")
        .count()
        .groupBy("cluster_id")
        .agg(
            F.expr("min_by(label, struct(-count, label)) as label"),
            F.expr("max(count) as votes"),
        )
    )
    return totals.join(top_labels, "cluster_id", "left").fillna({"votes": 0})


def address_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster addresses into likely wallets and write the address-to-cluster table."""
    dataset = Dataset(spark, data_dir)
    coins = materialize(aggregate_coins(dataset["outputs"]))
    addresses = coins.select("address").distinct()
    return publish_result(
        "address_clusters", assign_clusters(addresses, _roots(coins, dataset)), target
    )


def cluster_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance and most frequent address label of each likely wallet."""
    dataset = Dataset(spark, data_dir)
    coins = materialize(aggregate_coins(dataset["outputs"]))
    return aggregate_labelled_balances(
        aggregate_holdings(coins, dataset["inputs"]),
        _roots(coins, dataset),
        dataset["labels"],
    )


def _roots(coins: DataFrame, dataset: Dataset) -> DataFrame:
    senders = join_spending_inputs(coins, dataset["inputs"]).select(
        "spender", "address"
    )
    return find_wallet_roots(materialize(senders))
