"""Detect spend graph patterns that suggest laundering: equal-output mixes and peel chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.operators.coins import aggregate_coins
from chainloom.operators.display import format_for_display
from chainloom.operators.forest import find_roots
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import attach
from chainloom.operators.spends import NAMED_OUTPOINT
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import materialize, stage

MIN_PARTICIPANTS = 3
MIN_CHAIN_LENGTH = 4


def find_mixing_transactions(
    coins: DataFrame, inputs: DataFrame, min_participants: int
) -> DataFrame:
    """Find transactions that pay the same ``denomination`` to several addresses.

    A match has at least ``min_participants`` such addresses and at least one input for each.
    """
    counts_by_value = coins.groupBy("tx_hash", "value").agg(
        F.expr("count(*) as coins"),
        F.expr("if(value > 0, count(distinct address), 0) as owners"),
    )
    candidates = (
        counts_by_value.groupBy("tx_hash")
        .agg(
            F.expr("max(struct(owners, value)).value as denomination"),
            F.expr("max(owners) as participants"),
            F.expr("sum(coins) as coins"),
        )
        .where(f"participants >= {min_participants}")
    )
    input_counts = inputs.groupBy("tx_hash").agg(
        F.expr("count(distinct index) as input_count")
    )
    return (
        candidates.join(input_counts, "tx_hash")
        .where("input_count >= participants")
        .select("tx_hash", "denomination", "participants", "input_count", "coins")
    )


def find_peel_transactions(coins: DataFrame, inputs: DataFrame) -> DataFrame:
    """Find transactions with one input and two unequal coins; ``peeled`` is the smaller value."""
    two_coin_txs = (
        coins.groupBy("tx_hash")
        .agg(
            F.expr("count(*) = 2 and min(value) < max(value) as fits"),
            F.expr("max_by(index, value) as kept_index"),
            F.expr("min(value) as peeled"),
            F.expr("min_by(address, value) as payee"),
        )
        .where("fits")
    )
    single_input_txs = (
        inputs.selectExpr("tx_hash", "struct(index, in_hash, in_index) as input")
        .groupBy("tx_hash")
        .agg(F.expr("min(input) as input"), F.expr("min(input) = max(input) as alone"))
        .where("alone")
    )
    return two_coin_txs.join(single_input_txs, "tx_hash").select(
        "tx_hash", "kept_index", "peeled", "payee", "input.in_hash", "input.in_index"
    )


def build_peel_chains(peel_txs: DataFrame, min_length: int) -> DataFrame:
    """Return peels in chains of at least ``min_length`` (2 or more), with ``head`` and ``step``."""
    successors = peel_txs.groupBy(*NAMED_OUTPOINT).agg(F.expr("min(tx_hash) as node"))
    change_outpoints = peel_txs.selectExpr(
        "tx_hash as in_hash", "kept_index as in_index"
    )
    parent_links = successors.join(change_outpoints, NAMED_OUTPOINT).selectExpr(
        "node", "in_hash as parent"
    )
    descendants = find_roots(stage(parent_links)).selectExpr(
        "node as tx_hash", "root as head", "depth + 1 as step"
    )
    chain_lengths = (
        descendants.groupBy("head")
        .agg(F.expr("max(step) as chain_length"))
        .where(f"chain_length >= {min_length}")
    )
    heads = chain_lengths.selectExpr("*", "head as tx_hash", "1L as step")
    return (
        union_by_name(attach(descendants, chain_lengths, "head"), heads)
        .join(peel_txs, "tx_hash")
        .select("tx_hash", "head", "step", "chain_length", "peeled", "payee")
    )


def equal_output_mixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely mixing transactions, in which several inputs fund several equal-value outputs."""
    dataset = Dataset(spark, data_dir)
    return format_for_display(
        find_mixing_transactions(
            aggregate_coins(dataset["outputs"]), dataset["inputs"], MIN_PARTICIPANTS
        )
    )


def peel_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of transactions that each make a small payment and forward the remainder."""
    dataset = Dataset(spark, data_dir)
    peel_txs = materialize(
        find_peel_transactions(aggregate_coins(dataset["outputs"]), dataset["inputs"])
    )
    return format_for_display(build_peel_chains(peel_txs, MIN_CHAIN_LENGTH))
