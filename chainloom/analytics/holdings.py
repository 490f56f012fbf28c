"""UTXO ownership, wealth concentration and age distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.heights import interval_start
from chainloom.operators.coins import aggregate_coins, unspent, with_height
from chainloom.operators.display import format_for_display
from chainloom.operators.skew import running_totals, with_range_span
from chainloom.plans.workspace import publish_result
from chainloom.sources.dataset import Dataset
from chainloom.store.scratch import StagedTable, stage

RICH_LIST_LENGTH = 100
PERCENTILES = 100
# Ages in blocks: an hour, six hours, a day, a week, a month, a quarter and a year.
AGE_BAND_STARTS = (0, 6, 36, 144, 1008, 4320, 12960, 52560)


def compute_positive_balances(outputs: DataFrame, inputs: DataFrame) -> StagedTable:
    """Stage addresses with a positive ``balance``, their UTXO counts and a ``total`` measure."""
    balances = (
        unspent(aggregate_coins(outputs), inputs)
        .groupBy("address")
        .agg(F.expr("sum(value) as balance"), F.expr("count(*) as coins"))
    )
    return stage(
        balances.where("balance > 0"), total=F.expr("coalesce(sum(balance), 0)")
    )


def get_top_balances(balances: StagedTable, count: int) -> DataFrame:
    """Return the top ``count`` balances with their rank (``place``) and ``share`` of the total."""
    top_balances = balances.frame.orderBy(F.desc("balance"), "address").limit(count)
    ranking = F.expr(
        "sort_array(collect_list(struct(-balance, address, balance, coins))) as top"
    )
    return (
        top_balances.agg(ranking)
        .selectExpr("posexplode(top) as (position, owner)")
        .selectExpr(
            "position + 1 as place",
            "owner.address",
            "owner.balance",
            "owner.coins",
            f"owner.balance / {balances.measures['total']} as share",
        )
    )


def compute_percentile_groups(balances: StagedTable) -> DataFrame:
    """Compute exact percentile groups and the Gini coefficient of the balances.

    Addresses with equal balances share one rank range, which is then split at percentile
    boundaries. A very common balance thus takes a single row, and no task ranks all addresses.
    """
    count = balances.rows
    total = balances.measures["total"]
    ties = balances.frame.groupBy("balance").agg(F.expr("count(*) as tied"))
    rank_ranges = running_totals(
        with_range_span(ties, "balance").frame, [], ["balance"], run_end="tied"
    )

    def rank_to_percentile(rank: str) -> str:
        return f"({PERCENTILES} * ({rank}) + {count - 1}L) div {count}L"

    def percentile_to_max_rank(percentile: str) -> str:
        return f"({percentile}) * {count}L div {PERCENTILES}"

    percentiles_sql = f"sequence({rank_to_percentile('run_end - tied + 1')}, {rank_to_percentile('run_end')})"
    segments = rank_ranges.selectExpr(
        "*", f"explode({percentiles_sql}) as percentile"
    ).selectExpr(
        "cast(percentile as int) as percentile",
        "balance",
        f"greatest(run_end - tied, {percentile_to_max_rank('percentile - 1')}) as below",
        f"least(run_end, {percentile_to_max_rank('percentile')}) as up_to",
    )
    # Sum of (2i - n - 1) * balance over a segment's ranks i. All segments sum to n * total * Gini.
    gini_term = f"cast(balance * (up_to - below) as decimal(38, 0)) * (below + up_to - {count}L)"
    groups = (
        segments.where("up_to > below")
        .groupBy("percentile")
        .agg(
            F.expr("sum(up_to - below) as owners"),
            F.expr("min(balance) as min_balance"),
            F.expr("max(balance) as max_balance"),
            F.expr("sum(balance * (up_to - below)) as balance_total"),
            F.expr(f"sum({gini_term}) as spread"),
        )
    )
    # Unpartitioned windows are safe here: there is only one row per percentile.
    return groups.selectExpr(
        "* except (spread)",
        f"sum(balance_total) over (order by percentile) / {total} as cumulative_share",
        f"cast(sum(spread) over () as double) / {count * total}D as gini",
    )


def aggregate_by_age_band(coins_with_height: DataFrame, tip: int | None) -> DataFrame:
    """Aggregate coins, value and owners by age in blocks at ``tip``; unknown ages go to band -1."""
    age = F.lit(tip).cast("long") - F.col("height")
    bands = (
        coins_with_height.withColumn("age", F.when(age < 0, 0).otherwise(age))
        .groupBy(interval_start("age", AGE_BAND_STARTS).alias("band_start"))
        .agg(
            F.expr("count(*) as coins"),
            F.expr("sum(value) as value_total"),
            F.expr("count(distinct address) as owners"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per band.
    return bands.selectExpr(
        "*", "try_divide(value_total, sum(value_total) over ()) as share"
    )


def utxo_set(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a snapshot of all UTXOs with owner and height, overwriting the previous snapshot."""
    data = Dataset(spark, data_dir)
    coins = aggregate_coins(data["outputs"], "count(distinct address) as address_count")
    snapshot = with_height(unspent(coins, data["inputs"]), data["trxs"], how="left")
    return format_for_display(publish_result("utxo_set", snapshot, target))


def rich_list(
    spark: SparkSession, data_dir: str, count: int = RICH_LIST_LENGTH
) -> DataFrame:
    """Report the addresses with the largest balances and their share of total unspent value."""
    data = Dataset(spark, data_dir)
    return get_top_balances(
        compute_positive_balances(data["outputs"], data["inputs"]), count
    )


def wealth_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of unspent value as percentile groups and a Gini coefficient."""
    data = Dataset(spark, data_dir)
    return compute_percentile_groups(
        compute_positive_balances(data["outputs"], data["inputs"])
    )


def utxo_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the UTXO age distribution, relative to the highest stored block."""
    data = Dataset(spark, data_dir)
    utxos = unspent(aggregate_coins(data["outputs"]), data["inputs"])
    return aggregate_by_age_band(
        with_height(utxos, data["trxs"], how="left"), data.highest_block()
    )
