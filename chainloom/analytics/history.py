"""Point-in-time balances and UTXO set statistics by block height."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.heights import BLOCKS_PER_PERIOD
from chainloom.operators import spends
from chainloom.operators.coins import (
    aggregate_coins,
    stage_coins_for_addresses,
    with_coin_lifespans,
    build_coin_events,
)
from chainloom.operators.skew import semi_join, attach, running_totals, with_height_span
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import materialize, stage

UNITS_PER_COIN = 100_000_000
_MAX_HEIGHT_SENTINEL = 2**63 - 1


def compute_balance_history(coin_lifespans: DataFrame) -> DataFrame:
    """Compute ``received``, ``spent`` and the running ``balance`` per address and height."""
    balance_changes = (
        build_coin_events(coin_lifespans)
        .groupBy("address", "height")
        .agg(
            F.expr("sum(if(change > 0, value, 0)) as received"),
            F.expr("sum(if(change < 0, value, 0)) as spent"),
        )
        .selectExpr("*", "received - spent as net")
    )
    balances = running_totals(
        with_height_span(balance_changes), ["address"], ["height"], balance="net"
    )
    return balances.drop("net")


def get_balances_as_of(requests: DataFrame, coin_lifespans: DataFrame) -> DataFrame:
    """Return ``coins`` and ``balance`` as of ``at_height`` for each request with an address.

    This is an as-of join. Each request is added as a zero-value event, so the running total at its
    height is the result. This avoids a many-to-many join of requests and coins on hot addresses.
    """
    lookups = requests.where("address is not null").selectExpr(
        "request_id",
        "address",
        f"coalesce(at_height, {_MAX_HEIGHT_SENTINEL}) as height",
    )
    timeline = materialize(
        build_coin_events(coin_lifespans)
        .unionByName(
            lookups.selectExpr("address", "height", "0L as value", "0 as change")
        )
        .groupBy("address", "height")
        .agg(
            F.expr("sum(change) as net_coins"),
            F.expr("sum(change * value) as net_value"),
            F.expr("any(change = 0) as asked"),
        )
    )
    balances = running_totals(
        with_height_span(timeline),
        ["address"],
        ["height"],
        coins="net_coins",
        balance="net_value",
    ).where("asked")
    return attach(lookups, balances, "address", "height").select(
        "request_id", "coins", "balance"
    )


def compute_utxo_stats_by_height(coin_lifespans: DataFrame) -> DataFrame:
    """Compute coins created and spent per height, and the resulting UTXO set size and value."""
    changes = (
        build_coin_events(coin_lifespans)
        .groupBy("height")
        .agg(
            F.expr("count_if(change > 0) as coins_born"),
            F.expr("count_if(change < 0) as coins_spent"),
            F.expr("sum(change * value) as net_value"),
        )
        .selectExpr("*", "coins_born - coins_spent as net_coins")
    )
    total_cols = {"unspent_coins": "net_coins", "unspent_value": "net_value"}
    utxo_stats = running_totals(with_height_span(changes), [], ["height"], **total_cols)
    return utxo_stats.drop("net_coins", "net_value")


def compute_spent_coin_ages(coin_lifespans: DataFrame) -> DataFrame:
    """Aggregate the coins spent at each height, including their value weighted by age in days."""
    return (
        coin_lifespans.where("spent_at is not null")
        .selectExpr("spent_at as height", "value", "spent_at - born as age")
        .groupBy("height")
        .agg(
            F.expr("count(*) as coins"),
            F.expr("sum(value) as value_total"),
            F.expr("max(age) as oldest_age"),
            F.expr(
                f"sum(value / {UNITS_PER_COIN} * (age / {BLOCKS_PER_PERIOD})) as coin_days"
            ),
        )
    )


def address_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each address's received value, spent value and running balance by height."""
    return compute_balance_history(_load_coin_lifecycles(spark, data_dir))


def balance_at_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the balance of each requested address as of the requested height."""
    data = Dataset(spark, data_dir)
    requests = data["lookups"]
    coins = stage_coins_for_addresses(data["outputs"], requests)
    outpoints = spends.with_input_join_keys(coins.frame.select(*spends.OUTPOINT))
    inputs = stage(semi_join(data["inputs"], outpoints, coins.rows))
    tx_hashes = coins.frame.selectExpr("tx_hash as hash").union(
        inputs.frame.select("tx_hash")
    )
    trxs = semi_join(data["trxs"], tx_hashes, coins.rows + inputs.rows)
    return get_balances_as_of(
        requests, with_coin_lifespans(coins.frame, inputs.frame, trxs)
    )


def utxo_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and value of the UTXO set after each height."""
    return compute_utxo_stats_by_height(_load_coin_lifecycles(spark, data_dir))


def coin_days_destroyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coin days destroyed (spent value weighted by coin age) for each height."""
    return compute_spent_coin_ages(_load_coin_lifecycles(spark, data_dir))


def _load_coin_lifecycles(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return with_coin_lifespans(
        aggregate_coins(data["outputs"]), data["inputs"], data["trxs"]
    )
