"""Transaction fees, block fee statistics and miner rewards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.heights import height_to_period
from chainloom.operators.coins import aggregate_coins, spent_coins
from chainloom.operators.display import format_for_display
from chainloom.operators.frames import union_by_name
from chainloom.operators.skew import semi_join, attach, exact_median
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import materialize

UNKNOWN_MINER = "(unknown)"


def compute_transaction_values(
    trxs: DataFrame, outputs: DataFrame, inputs: DataFrame
) -> DataFrame:
    """Compute the height, input value, output value, fee and fee rate of each ``tx_hash``.

    The fee is null unless every input and output resolves to a coin. The rate also needs a size
    above 1, the placeholder written by bulk loads. The three sources are unioned and aggregated
    once instead of being joined.
    """
    coins = aggregate_coins(outputs)
    combined = union_by_name(
        trxs.selectExpr("hash as tx_hash", "block_id", "ins", "outs", "txsize"),
        coins.selectExpr("tx_hash", "value as made"),
        spent_coins(coins, inputs).selectExpr("spender as tx_hash", "value as used"),
    )
    is_complete = "count(used) = max(ins) and count(made) = max(outs)"
    return (
        combined.groupBy("tx_hash")
        .agg(
            F.expr("min(block_id) as height"),
            F.expr("sum(used) as input_value"),
            F.expr("sum(made) as output_value"),
            F.expr(f"if({is_complete}, sum(used) - sum(made), null) as fee"),
            F.expr("max(txsize) as txsize"),
        )
        .selectExpr(
            "* except (txsize)", "if(txsize > 1, fee / txsize, null) as fee_rate"
        )
    )


def aggregate_block_stats(
    blocks: DataFrame, trxs: DataFrame, tx_values: DataFrame
) -> DataFrame:
    """Compute totals and the median fee rate over each block's distinct transactions.

    ``tx_values`` is the result of ``compute_transaction_values``.
    """
    block_trxs = trxs.selectExpr("block_id as id", "hash as tx_hash").distinct()
    tx_fees = materialize(
        attach(block_trxs, tx_values, "tx_hash").select(
            "id", "output_value", "fee", "fee_rate"
        )
    )
    totals = tx_fees.groupBy("id").agg(
        F.expr("count(*) as tx_count"),
        F.expr("sum(output_value) as output_value"),
        F.expr("count(fee) as priced_txs"),
        F.expr("sum(fee) as fees"),
    )
    medians = exact_median(tx_fees, "id", "fee_rate").withColumnRenamed(
        "median", "median_fee_rate"
    )
    block_stats = blocks.select("id", "blksize").join(totals, "id", "left").fillna(0)
    return block_stats.join(medians, "id", "left")


def aggregate_miners_by_period(blocks: DataFrame, outputs: DataFrame) -> DataFrame:
    """Aggregate block counts and rewards by period and miner.

    A block's miner is the address of its largest coinbase coin.
    """
    coinbases = blocks.select(
        height_to_period("id").alias("period"), F.expr("coinbase as tx_hash")
    )
    payouts = (
        aggregate_coins(semi_join(outputs, coinbases.select("tx_hash"), blocks.count()))
        .groupBy("tx_hash")
        .agg(
            F.expr("min_by(address, struct(-value, index)) as miner"),
            F.expr("sum(value) as reward"),
        )
    )
    return (
        attach(coinbases, payouts, "tx_hash", how="left")
        .fillna({"miner": UNKNOWN_MINER, "reward": 0})
        .groupBy("period", "miner")
        .agg(F.expr("count(*) as block_count"), F.expr("sum(reward) as reward"))
        .selectExpr(
            "*", "block_count / sum(block_count) over (partition by period) as share"
        )
    )


def transaction_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fee and fee rate of every transaction whose inputs and outputs are all stored."""
    data = Dataset(spark, data_dir)
    tx_values = compute_transaction_values(
        data["trxs"], data["outputs"], data["inputs"]
    )
    return format_for_display(tx_values.where("fee is not null"))


def block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction count, output value, fees and median fee rate for each stored block."""
    data = Dataset(spark, data_dir)
    tx_values = compute_transaction_values(
        data["trxs"], data["outputs"], data["inputs"]
    )
    return aggregate_block_stats(data["blocks"], data["trxs"], tx_values)


def miner_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payout address's rewards and share of mined blocks per period."""
    data = Dataset(spark, data_dir)
    return aggregate_miners_by_period(data["blocks"], data["outputs"])
