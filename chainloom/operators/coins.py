"""The deduplicated view of the ledger used by all reports.

A *coin* is an output deduplicated by outpoint, taking the maximum ``value`` and the minimum
``address`` (its owner) across its rows. A transaction's height is its minimum stored height. This
avoids double-counting duplicate rows, multi-address outputs and replaced blocks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.operators import spends
from chainloom.operators.skew import semi_join, attach
from chainloom.operators.spends import OUTPOINT
from chainloom.store.scratch import StagedTable, stage


def aggregate_coins(outputs: DataFrame, *agg_exprs: str) -> DataFrame:
    """Aggregate outputs to one row per coin; ``agg_exprs`` are additional SQL aggregates."""
    return (
        spends.complete(outputs)
        .groupBy(*OUTPOINT)
        .agg(
            F.expr("min(address) as address"),
            F.expr("max(cast(value as bigint)) as value"),
            *map(F.expr, agg_exprs),
        )
    )


def stage_coins_for_addresses(outputs: DataFrame, addresses: DataFrame) -> StagedTable:
    """Stage the coins owned by ``addresses``. Small lookups scan ``outputs`` without a shuffle."""
    address_keys = addresses.select("address")
    address_count = addresses.count()
    outpoints = stage(semi_join(outputs, address_keys, address_count).select(*OUTPOINT))
    # An output that lists a requested address may still be owned by one that sorts lower.
    coins = aggregate_coins(semi_join(outputs, outpoints.frame, outpoints.rows))
    return stage(semi_join(coins, address_keys, address_count))


def tx_heights(trxs: DataFrame) -> DataFrame:
    """Return the minimum ``height`` per ``tx_hash``, ignoring rows with a null height."""
    txs_in_blocks = trxs.where("block_id is not null")
    return txs_in_blocks.groupBy(F.expr("hash as tx_hash")).agg(
        F.expr("min(block_id) as height")
    )


def with_height(df: DataFrame, trxs: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``height`` by joining on ``tx_hash``; unmatched rows are dropped by default."""
    return attach(df, tx_heights(trxs), "tx_hash", how=how)


def unspent(coins: DataFrame, inputs: DataFrame) -> DataFrame:
    """Return the coins that no input references."""
    return with_spent_flag(coins, inputs).where("not is_spent").drop("is_spent")


def with_spent_flag(coins: DataFrame, inputs: DataFrame) -> DataFrame:
    """Add ``is_spent``. Both sides are unique by outpoint, so the join has no hot key."""
    spent = (
        spends.select_referenced_outpoints(inputs)
        .distinct()
        .withColumn("is_spent", F.lit(True))
    )
    return coins.join(spent, OUTPOINT, "left").fillna({"is_spent": False})


def join_spending_inputs(coins: DataFrame, inputs: DataFrame) -> DataFrame:
    """Join each coin to every input row that references it, adding its txid as ``spender``."""
    return attach(
        spends.select_referenced_outpoints(inputs, "tx_hash as spender"),
        coins,
        *OUTPOINT,
    )


def spent_coins(coins: DataFrame, inputs: DataFrame) -> DataFrame:
    """Return ``join_spending_inputs`` deduplicated by coin and spender, so it is safe to sum."""
    return join_spending_inputs(
        coins, inputs.select("tx_hash", *spends.NAMED_OUTPOINT).distinct()
    )


def with_coin_lifespans(
    coins: DataFrame, inputs: DataFrame, trxs: DataFrame
) -> DataFrame:
    """Add each coin's creation height (``born``) and spend height (``spent_at``, null if unspent).

    The spend height is that of the first spend, clamped to at least the creation height. Coins
    without a height are dropped.
    """
    first_spends = (
        spends.select_referenced_outpoints(with_height(inputs, trxs), "height")
        .groupBy(*OUTPOINT)
        .agg(F.expr("min(height) as first_spend"))
    )
    return with_height(coins.join(first_spends, OUTPOINT, "left"), trxs).selectExpr(
        *coins.columns,
        "height as born",
        "if(first_spend < height, height, first_spend) as spent_at",
    )


def build_coin_events(lifespans: DataFrame) -> DataFrame:
    """Return one row per coin creation (``change`` 1) or spend (-1), with its ``height``."""
    events_expr = "stack(2, born, 1, spent_at, -1) as (height, change)"
    return lifespans.selectExpr("address", "value", events_expr).where(
        "height is not null"
    )


def aggregate_holdings(coins: DataFrame, inputs: DataFrame) -> DataFrame:
    """Compute ``coins``, value ``received``, ``spent_coins`` and unspent ``balance`` per owner."""
    return (
        with_spent_flag(coins, inputs)
        .groupBy("address")
        .agg(
            F.expr("count(*) as coins"),
            F.expr("sum(value) as received"),
            F.expr("count_if(is_spent) as spent_coins"),
            F.expr("sum(if(is_spent, 0, value)) as balance"),
        )
    )
