"""Trace funds downstream from flagged watchlist addresses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.operators import spends
from chainloom.operators.coins import (
    aggregate_coins,
    stage_coins_for_addresses,
    spent_coins,
    with_spent_flag,
)
from chainloom.operators.display import format_for_display
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import (
    attach,
    broadcast_if_small,
    broadcast_staged_if_small,
)
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import StagedTable, materialize, stage

MAX_HOPS = 6
TAINT_STEPS = 8


def get_flagged_addresses(watchlist: DataFrame) -> DataFrame:
    return watchlist.where("reason = 'flagged'").select("address")


def with_watchlist_flag(coins: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add a ``flagged`` column that is true if the coin's address is flagged in the watchlist."""
    flagged_addresses = (
        get_flagged_addresses(watchlist).distinct().withColumn("flagged", F.lit(True))
    )
    return attach(coins, flagged_addresses, "address", how="left").fillna(
        {"flagged": False}
    )


def find_reachable_transactions(
    source_coins: StagedTable, inputs: DataFrame, max_hops: int
) -> DataFrame:
    """Find each ``tx_hash`` within ``max_hops`` of the source coins, with its nearest ``origin``.

    Uses breadth-first search: each hop expands only the transactions found by the previous hop.
    """
    frontier = source_coins
    join_keys = spends.NAMED_OUTPOINT
    frontier_origins = spends.with_input_join_keys(
        source_coins.frame.selectExpr("tx_hash", "index", "address as origin")
    )
    levels = [inputs.selectExpr("tx_hash", "0 as hops", "'' as origin").limit(0)]
    for hops in range(1, max_hops + 1):
        if not frontier.rows:
            break
        frontier = stage(
            inputs.join(broadcast_if_small(frontier_origins, frontier.rows), join_keys)
            .groupBy("tx_hash")
            .agg(F.lit(hops).alias("hops"), F.expr("min(origin) as origin"))
            .join(union_by_name(*levels), "tx_hash", "left_anti")
        )
        levels.append(frontier.frame)
        frontier_origins = frontier.frame.selectExpr("tx_hash as in_hash", "origin")
        join_keys = ["in_hash"]
    return union_by_name(*levels)


def with_taint(coins: DataFrame, inputs: DataFrame, steps: int) -> DataFrame:
    """Add ``taint``, the fraction of each coin's value that originates from flagged coins.

    All unflagged coins of a transaction have the same taint, so it is propagated per transaction,
    and only where it is nonzero. ``coins`` needs the ``flagged`` column from
    ``with_watchlist_flag`` and is read twice.
    """
    funding = (
        spent_coins(coins, inputs)
        .groupBy("spender", F.expr("if(flagged, null, tx_hash) as funder"))
        .agg(F.expr("sum(value) as value"))
    )
    input_totals = (
        funding.groupBy("spender").agg(F.expr("sum(value) as total")).where("total > 0")
    )
    funding_edges = materialize(attach(funding, input_totals, "spender"))
    flagged_funding = funding_edges.where("funder is null").withColumn(
        "taint", F.lit(1.0)
    )

    tainted_txs = flagged_funding.select("funder", "taint").limit(0)
    previous = None
    for _ in range(steps):
        current = stage(
            union_by_name(flagged_funding, funding_edges.join(tainted_txs, "funder"))
            .groupBy("spender", "total")
            .agg(F.expr("sum(value * taint) / total as taint"))
            .where("taint != 0")
            .selectExpr("spender as funder", "taint")
        )
        if previous:
            previous.discard()
        tainted_txs = broadcast_staged_if_small(current)
        previous = current
    coins_with_taint = coins.join(
        tainted_txs.toDF("tx_hash", "taint"), "tx_hash", "left"
    )
    return coins_with_taint.withColumn(
        "taint", F.expr("if(flagged, 1D, coalesce(taint, 0D))")
    )


def trace_flagged_funds(
    spark: SparkSession, data_dir: str, max_hops: int = MAX_HOPS
) -> DataFrame:
    """Find the transactions that funds from flagged addresses reach within ``max_hops``."""
    dataset = Dataset(spark, data_dir)
    source_coins = stage_coins_for_addresses(
        dataset["outputs"], get_flagged_addresses(dataset["watchlist"])
    )
    return format_for_display(
        find_reachable_transactions(source_coins, dataset["inputs"], max_hops)
    )


def taint_shares(
    spark: SparkSession, data_dir: str, steps: int = TAINT_STEPS
) -> DataFrame:
    """Return tainted coins with the fraction that comes from flagged addresses, split pro rata."""
    dataset = Dataset(spark, data_dir)
    coins = materialize(
        with_watchlist_flag(aggregate_coins(dataset["outputs"]), dataset["watchlist"])
    )
    tainted_coins = with_taint(coins, dataset["inputs"], steps).where("taint > 0")
    return format_for_display(
        with_spent_flag(tainted_coins, dataset["inputs"]),
        *spends.OUTPOINT,
        "address",
        "value",
        "taint",
        "not is_spent as unspent",
    )
